"""Strict JSON decoding of message bodies and typed access to their fields.

Payloads are decoded once into a ``VARIANT`` and every field is read from it with native
expressions, so the whole check-and-cast chain stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space, the only characters allowed around the top-level value.
JSON_WHITESPACE = " \t\n\r"
# White space trimmed from numeric and boolean text.
TEXT_WHITESPACE = " \t\n\r\x0b\x0c"

# Decimal number text accepted for measures: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text accepted for heartbeat metrics.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Texts read as booleans for ntp_sync, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def payload_text(payload: Column) -> Column:
    """The body as text when it is valid UTF-8, else null."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_object(text: Column) -> Column:
    """Parse a JSON object strictly; null unless ``text`` holds exactly one JSON object.

    ``try_parse_json`` already refuses single quotes, bare NaN/Infinity, leading zeros and a
    byte-order mark, but it stops after the first value; the trimmed text must therefore
    start with ``{`` and end with ``}``, and wrapping it in brackets must give a one-element
    array, which rules out trailing values and text.  As a ``]`` in the text could close that
    bracket early, the text must also be the one value of an object.  The cheap edge test runs first.
    """
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    edges = trimmed.startswith("{") & trimmed.endswith("}")
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.when(edges, F.when(one_value & one_member, F.try_parse_json(text)))


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    for char, code in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\x0b", "\\u000B"), ("\x0c", "\\u000C")):
        escaped = escaped.replace(char, code)
    return f"'{escaped}'"


def kind_sql(value: str, schema: str) -> str:
    """SQL for the JSON kind of VARIANT column ``value`` whose ``schema_of_variant`` is ``schema``."""
    return f"""CASE WHEN {value} IS NULL THEN 'absent'
        WHEN {schema} = 'VOID' THEN 'null'
        WHEN {schema} = 'STRING' THEN 'string'
        WHEN {schema} = 'BOOLEAN' THEN 'boolean'
        WHEN {schema} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 'integer'
        WHEN {schema} LIKE 'DECIMAL%' OR {schema} IN ('DOUBLE', 'FLOAT') THEN 'fraction'
        WHEN {schema} LIKE 'ARRAY%' THEN 'array'
        WHEN {schema} LIKE 'OBJECT%' THEN 'object' END"""


def with_fields(df: DataFrame, obj: str, names: list[str]) -> DataFrame:
    """Add, for each top-level field ``n`` of the object column ``obj``: ``f_n`` (VARIANT,
    null when absent), ``k_n`` (its JSON kind), ``s_n`` (the text of a string, trimmed)
    and ``n_n`` (the value of a number or boolean as a double).

    Built as SQL expressions, a few stages in all, so planning stays cheap however many
    fields are read.
    """
    df = df.selectExpr("*", *[f"variant_get({obj}, '$.{n}', 'variant') AS f_{n}" for n in names])
    df = df.selectExpr("*", *[f"schema_of_variant(f_{n}) AS t_{n}" for n in names])
    df = df.selectExpr("*", *[f"{kind_sql(f'f_{n}', f't_{n}')} AS k_{n}" for n in names]).drop(
        *[f"t_{n}" for n in names]
    )
    trim = sql_string(TEXT_WHITESPACE)
    exprs = []
    for n in names:
        exprs.append(f"CASE WHEN k_{n} = 'string' THEN btrim(try_variant_get(f_{n}, '$', 'string'), {trim}) END AS s_{n}")
        exprs.append(
            f"CASE WHEN k_{n} IN ('integer', 'fraction', 'boolean') THEN try_variant_get(f_{n}, '$', 'double') END AS n_{n}"
        )
    return df.selectExpr("*", *exprs)


def with_measures(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add ``out = struct(outcome, value)`` for each field ``name`` -> ``out``: the field cast
    to a 32-bit float.

    Numbers, booleans (1.0 and 0.0) and decimal text are accepted; anything else is
    ``bad_measure``.  A value beyond the float range, or nonzero but rounding to zero, is
    ``bad_value``.  Needs the columns of :func:`with_fields`.
    """
    pattern = sql_string(DECIMAL_TEXT)
    wide = [
        f"""CASE WHEN k_{n} IN ('integer', 'fraction', 'boolean') THEN n_{n}
                 WHEN s_{n} RLIKE {pattern} THEN try_cast(s_{n} AS DOUBLE) END AS _w_{out}"""
        for n, out in names.items()
    ]
    df = df.selectExpr("*", *wide)
    df = df.selectExpr("*", *[f"CAST(_w_{out} AS FLOAT) AS _f_{out}" for out in names.values()])
    result = []
    for out in names.values():
        w, f = f"_w_{out}", f"_f_{out}"
        outcome = f"""CASE WHEN {w} IS NULL THEN 'bad_measure'
            WHEN isnan({f}) OR {f} IN (CAST('Infinity' AS FLOAT), CAST('-Infinity' AS FLOAT)) THEN 'bad_value'
            WHEN {f} = 0 AND {w} != 0 THEN 'bad_value' ELSE 'ok' END"""
        result.append(f"named_struct('outcome', {outcome}, 'value', CASE WHEN ({outcome}) = 'ok' THEN {f} END) AS {out}")
    temporary = [c for out in names.values() for c in (f"_w_{out}", f"_f_{out}")]
    return df.selectExpr("*", *result).drop(*temporary)


def with_int32s(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add ``out`` for each field ``name`` -> ``out``: the field as a 32-bit integer, null
    when it cannot be one.

    Integers are kept, fractions are rounded half away from zero, integer text is read,
    and booleans, other text, containers and values outside the signed 32-bit range are
    refused.  Needs the columns of :func:`with_fields`.
    """
    pattern = sql_string(INTEGER_TEXT)
    wide = [
        f"""CASE WHEN k_{n} = 'integer' THEN try_variant_get(f_{n}, '$', 'decimal(38,0)')
                 WHEN k_{n} = 'fraction' THEN coalesce(
                     CAST(round(try_variant_get(f_{n}, '$', 'decimal(38,18)'), 0) AS DECIMAL(38,0)),
                     try_cast(round(try_variant_get(f_{n}, '$', 'double'), 0) AS DECIMAL(38,0)))
                 WHEN s_{n} RLIKE {pattern} THEN try_cast(s_{n} AS DECIMAL(38,0)) END AS _w_{out}"""
        for n, out in names.items()
    ]
    df = df.selectExpr("*", *wide)
    narrow = [
        f"CASE WHEN _w_{out} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST(_w_{out} AS INT) END AS {out}"
        for out in names.values()
    ]
    return df.selectExpr("*", *narrow).drop(*[f"_w_{out}" for out in names.values()])


def sorted_keys(obj: Column) -> Column:
    """Sorted distinct top-level key names of a decoded object."""
    return F.array_sort(F.map_keys(obj.try_cast("map<string,variant>")))
