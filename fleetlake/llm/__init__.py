"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Each module holds one operator with
its general interface, and a packaged job ``(spark, tables_dir) -> DataFrame`` that applies
it to a folder of tables.
"""
