"""Timestamp normalisation, boot-clock repair and fixed-width time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import payload as P

# The boot-clock text some sensors send before their clock is synchronised.
BOOT_CLOCK_TEXT = "1970-01-01 01:00:02"

# Calendar date and time in UTC, for texts ending in Z or +00:00.
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z in microseconds since 1970.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999

UTC_FORM = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:[.,]([0-9]+))?)?(?:Z|\+00:00)\z"
)
# Basic form YYYYMMDDThhmmss with an optional fraction, read as UTC.
BASIC_FORM = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})(?:[.,]([0-9]+))?\z"
# Calendar date, optionally followed by a time and a +hh:mm or -hh:mm offset.
EXTENDED_FORM = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:[.,]([0-9]+))?)?(?:([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)


def _template(count: int) -> str:
    return ",".join(f"${i}" for i in range(1, count + 1))


def with_normalized_timestamp(
    df: DataFrame,
    value: str,
    received_at: str,
    out: str,
    discard_negative_offset: bool = False,
) -> DataFrame:
    """Add ``out = struct(time, fell_back, bad)``: the UTC instant of timestamp field ``value``.

    ``value`` names a VARIANT column holding the payload's timestamp field.  The first
    matching rule applies:

    1. Text ending in ``Z`` or ``+00:00`` must be a calendar date and time; else ``bad``.
    2. Text with ``T`` and none of ``+``, ``-``, ``Z`` must be the basic form
       ``YYYYMMDDThhmmss``; else ``bad``.
    3. Other text must be a calendar date, optionally with a time and an offset, which is
       applied; unreadable text falls back to ``received_at``.
    4. A non-text value falls back to ``received_at``.

    Fractions are cut to microseconds.  With ``discard_negative_offset`` a negative offset
    in rule 3 is dropped and the clock time is labelled UTC, as older ingestion code did.
    Each rule is tested with one pattern match and the date-time fields are captured once;
    the stages are SQL expressions, so planning stays cheap.
    """
    q = P.sql_string
    t, rule, g = f"_{out}_text", f"_{out}_rule", f"_{out}_g"
    df = df.selectExpr(
        "*",
        f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END AS {t}",
    )
    df = df.selectExpr(
        "*",
        f"""CASE WHEN {t} IS NULL THEN 'none'
                 WHEN endswith({t}, 'Z') OR endswith({t}, '+00:00') THEN 'utc'
                 WHEN contains({t}, 'T') AND NOT contains({t}, '+') AND NOT contains({t}, '-')
                      AND NOT contains({t}, 'Z') THEN 'basic'
                 ELSE 'extended' END AS {rule}""",
    )
    df = df.selectExpr(
        "*",
        f"""CASE WHEN {rule} = 'utc' AND {t} RLIKE {q(UTC_FORM)}
                   THEN split(regexp_replace({t}, {q(UTC_FORM)}, '{_template(7)}'), ',', -1)
                 WHEN {rule} = 'basic' AND {t} RLIKE {q(BASIC_FORM)}
                   THEN split(regexp_replace({t}, {q(BASIC_FORM)}, '{_template(7)}'), ',', -1)
                 WHEN {rule} = 'extended' AND {t} RLIKE {q(EXTENDED_FORM)}
                   THEN split(regexp_replace({t}, {q(EXTENDED_FORM)}, '{_template(10)}'), ',', -1)
            END AS {g}""",
    )
    parts = ["year", "month", "day", "hour", "minute", "second"]
    number = [
        f"CASE WHEN coalesce(get({g}, {i}), '') != '' THEN try_cast(get({g}, {i}) AS INT) END AS _{out}_{name}"
        for i, name in enumerate(parts)
    ]
    number += [
        f"CASE WHEN coalesce(get({g}, 8), '') != '' THEN try_cast(get({g}, 8) AS INT) ELSE 0 END AS _{out}_oh",
        f"CASE WHEN coalesce(get({g}, 9), '') != '' THEN try_cast(get({g}, 9) AS INT) ELSE 0 END AS _{out}_om",
        f"coalesce(try_cast(rpad(substring(get({g}, 6), 1, 6), 6, '0') AS BIGINT), 0) AS _{out}_micros",
        f"coalesce(get({g}, 7), '') = '-' AS _{out}_negative",
    ]
    df = df.selectExpr("*", *number)
    y, mo, d, h, mi, sec, oh, om, micros, neg = (
        f"_{out}_{n}" for n in ("year", "month", "day", "hour", "minute", "second", "oh", "om", "micros", "negative")
    )
    sign = f"CASE WHEN {neg} THEN {0 if discard_negative_offset else -1} ELSE 1 END"
    valid = (
        f"coalesce({h}, 0) <= 23 AND coalesce({mi}, 0) <= 59 AND coalesce({sec}, 0) <= 59"
        f" AND {oh} <= 23 AND {om} <= 59"
    )
    base = (
        f"try_make_timestamp({y}, {mo}, {d}, coalesce({h}, 0), coalesce({mi}, 0),"
        f" CAST(coalesce({sec}, 0) AS DECIMAL(8,6)), 'UTC')"
    )
    offset = f"CAST({sign} AS BIGINT) * CAST({oh} * 3600 + {om} * 60 AS BIGINT) * 1000000"
    parsed = f"_{out}_parsed"
    df = df.selectExpr(
        "*",
        f"CASE WHEN {g} IS NOT NULL AND {valid} THEN unix_micros({base}) + {micros} - {offset} END AS {parsed}",
    )
    # Calendars end at both sides: instants outside the years 1 to 9999 are unreadable.
    df = df.withColumn(parsed, F.expr(f"CASE WHEN {parsed} BETWEEN {FIRST_MICROS} AND {LAST_MICROS} THEN timestamp_micros({parsed}) END"))
    strict = f"{rule} IN ('utc', 'basic')"
    df = df.selectExpr(
        "*",
        f"""named_struct(
                'time', CASE WHEN NOT {strict} AND {parsed} IS NULL THEN {received_at} ELSE {parsed} END,
                'fell_back', NOT {strict} AND {parsed} IS NULL,
                'bad', {strict} AND {parsed} IS NULL) AS {out}""",
    )
    return df.drop(t, rule, g, parsed, y, mo, d, h, mi, sec, oh, om, micros, neg)


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Floor ``ts`` to a whole multiple of ``width_seconds`` since 1970-01-01 00:00 UTC."""
    width = width_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_end(ts: Column, width_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(bucket_start(ts, width_seconds)) + width_seconds * 1_000_000)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(ts)


def utc_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text; naive input means UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
