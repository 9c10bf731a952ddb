"""Hand the changes of a stored series to a downstream system, each once.

The series only grows by files, so Spark's file stream is the change feed, and its checkpoint
remembers what has been handed over.  A load that failed is repeated under its number and
replaces what it had written, without gaps or doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import messages as M
from fleetlake.operators.merge import KEY, winners
from fleetlake.plans import store
from fleetlake.plans.feed_jobs import adding_store, judged_feed
from fleetlake.plans.ingest import Store, add_accepted, stored_rows
from fleetlake.sources import read_table
from fleetlake.streaming.ingest import run_stream

LOAD = "load"


def next_load(spark: SparkSession, st: Store, series: str) -> DataFrame:
    """Rows of a series added or corrected since the last load, with ``change``: insert or update.

    The series in ``st.tables_dir`` count as handed over before the first load.  Each row has the
    values after the merge.  Rows that retention has expired are not reported.
    """
    path, columns = st.path(f"loads/{series}"), [f.name for f in schemas.SERIES_SCHEMAS[series].fields]
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.SERIES_SCHEMAS[series].fields)}, change string, {LOAD} long"
    made: list[int] = []

    def each_batch(batch: DataFrame, number: int) -> None:
        keys = batch.select(store.DAY, *KEY).distinct()
        merged = winners(stored_rows(spark, st, series).join(keys, [store.DAY, *KEY], "left_semi"), schemas.SERIES_VALUES[series])
        known = spark.createDataFrame([], batch.select(*KEY).schema)
        if st.tables_dir:
            known = known.unionByName(read_table(spark, st.tables_dir, series).select(*KEY))
        if store.exists(spark, path):
            known = known.unionByName(spark.read.schema(schema).parquet(path).where(F.col(LOAD) < number).select(*KEY))
        known = known.join(keys, KEY, "left_semi").distinct().withColumn("known", F.lit(True))
        change = F.when(F.col("known"), "update").otherwise("insert").alias("change")
        merged.join(known, KEY, "left").select(*columns, change).write.mode("overwrite").parquet(f"{path}/{LOAD}={number}")
        made.append(number)

    if store.exists(spark, st.path(series)):
        added = spark.readStream.schema(store.stored_schema(series)).option("basePath", st.path(series)).parquet(st.path(series))
        run_stream(added, each_batch, st.path(f"_handed_over/{series}"))
    if not made:
        return spark.createDataFrame([], schema).drop(LOAD)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{LOAD}={n}" for n in made]).drop(LOAD)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that the landed feed adds to the stored ones or corrects, as the next load."""
    st = adding_store(spark, tables_dir, "warehouse-load")
    add_accepted(spark, st, "sensor_data", M.accepted_readings(judged_feed(spark, tables_dir)))
    return next_load(spark, st, "sensor_data").select("device_mac_addr", "time", "temperature", "humidity", "reception_time", "change")
