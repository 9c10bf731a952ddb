"""From raw envelopes to accepted readings, accepted heartbeats and rejects.

All checks are native column expressions over one decoded VARIANT per message, evaluated
in a single narrow stage; the only other input is the device registry, joined on the
topic's device.  Every message gets either a typed row or the first failing reason:

    bad_topic, unsupported_type, bad_json, id_mismatch, missing_field, bad_measure,
    unknown_device, bad_timestamp, bad_value
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import payload as P
from fleetlake.functions.timestamps import BOOT_CLOCK_TEXT, with_normalized_timestamp

DEFAULT_ROOT = "fleet"
MESSAGE_TYPES = ("data", "heartbeat")
# Fill-in values of heartbeat metrics that are absent or JSON null.
HEARTBEAT_DEFAULTS = {"rssi": -999, "free_heap": 0, "uptime": 0, "min_heap": 0}


def parse_topic(messages: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add ``topic_valid``, ``topic_device``, ``topic_type`` and ``message_type``.

    A topic is valid with exactly four ``/``-separated segments (empty ones count) whose
    first two are ``root`` and ``sensor``.  ``message_type`` is the fourth segment of any
    four-segment topic, for reporting.
    """
    parts = F.split(F.col("topic"), "/", -1)
    four = F.size(parts) == 4
    valid = four & (F.get(parts, 0) == root) & (F.get(parts, 1) == "sensor")
    return messages.withColumns(
        {
            "topic_valid": valid,
            "topic_device": F.when(valid, F.get(parts, 2)),
            "topic_type": F.when(valid, F.get(parts, 3)),
            "message_type": F.when(four, F.get(parts, 3)),
        }
    )


def decode(messages: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Topic fields plus ``routed``, ``obj`` (the payload object as VARIANT) and ``json_ok``.

    The body text is validated once and kept as a column, so parsing and the strictness
    checks of :func:`fleetlake.functions.payload.decode_object` reuse it.
    """
    df = parse_topic(messages, root)
    routed = F.col("topic_valid") & F.col("topic_type").isin(*MESSAGE_TYPES)
    df = df.withColumn("routed", routed)
    df = df.withColumn("_text", F.when(F.col("routed"), P.payload_text(F.col("payload"))))
    df = df.withColumn("obj", P.decode_object(F.col("_text"))).drop("_text")
    return df.withColumn("json_ok", F.col("obj").isNotNull())


def registry_keys(devices: DataFrame) -> DataFrame:
    """One row per registered MAC with the earliest time it counts as registered.

    A null ``created_at`` means registered since forever.
    """
    since = F.coalesce(F.col("created_at"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    return devices.where(F.col("device_mac_addr").isNotNull()).groupBy(
        F.col("device_mac_addr").alias("reg_mac")
    ).agg(F.min(since).alias("registered_since"))


def classify(
    messages: DataFrame,
    devices: DataFrame,
    root: str = DEFAULT_ROOT,
    discard_negative_offset: bool = False,
    registry_by_arrival: bool = False,
) -> DataFrame:
    """Judge every landed message.

    Returns the envelope columns plus ``message_type``, ``device_mac_addr`` (the topic's
    device), ``branch`` (``reading`` or ``heartbeat`` when routed), ``reason`` (null when
    accepted), the event ``time`` and the typed values of both series.  Intermediate
    checks are kept as columns for the diagnostic operators.

    With ``registry_by_arrival`` a device counts as registered only for messages received
    at or after its ``created_at``, which is how a stream that re-reads the registry sees
    devices added while it runs.
    """
    names = ["device_id", "temperature", "humidity", "timestamp", *HEARTBEAT_DEFAULTS, "ntp_sync"]
    df = P.with_fields(decode(messages, root), "obj", names)
    truthy = """CASE WHEN k_timestamp = 'string' THEN length(try_variant_get(f_timestamp, '$', 'string')) > 0
                     WHEN k_timestamp IN ('integer', 'fraction', 'boolean') THEN n_timestamp != 0
                     WHEN k_timestamp = 'array' THEN array_size(try_cast(f_timestamp AS ARRAY<VARIANT>)) > 0
                     WHEN k_timestamp = 'object' THEN size(map_keys(try_cast(f_timestamp AS MAP<STRING, VARIANT>))) > 0
                     ELSE false END"""
    df = df.selectExpr(
        "*",
        "k_device_id = 'string' AND try_variant_get(f_device_id, '$', 'string') = topic_device AS id_ok",
        f"""topic_device != '' AND k_temperature NOT IN ('absent', 'null')
            AND k_humidity NOT IN ('absent', 'null') AND ({truthy}) AS reading_valid""",
        f"""topic_type = 'data' AND k_timestamp = 'string'
            AND try_variant_get(f_timestamp, '$', 'string') = {P.sql_string(BOOT_CLOCK_TEXT)} AS repaired""",
    )
    df = P.with_measures(df, {"temperature": "t_cast", "humidity": "h_cast"})
    df = P.with_int32s(df, {n: f"i_{n}" for n in HEARTBEAT_DEFAULTS})
    df = with_normalized_timestamp(df, "f_timestamp", "received_at", "norm", discard_negative_offset)

    # Heartbeat metrics: defaults for absent or null, strict coercion for the rest.
    hb = []
    bad = []
    for name, default in HEARTBEAT_DEFAULTS.items():
        hb.append(f"CASE WHEN k_{name} IN ('absent', 'null') THEN {default} ELSE i_{name} END AS hb_{name}")
        bad.append(f"(k_{name} NOT IN ('absent', 'null') AND i_{name} IS NULL)")
    ntp = f"""CASE WHEN k_ntp_sync = 'boolean' THEN n_ntp_sync != 0
                   WHEN lower(s_ntp_sync) IN ({", ".join(P.sql_string(w) for w in P.TRUE_WORDS)}) THEN true
                   WHEN lower(s_ntp_sync) IN ({", ".join(P.sql_string(w) for w in P.FALSE_WORDS)}) THEN false END"""
    hb.append(f"CASE WHEN k_ntp_sync = 'absent' THEN false WHEN k_ntp_sync = 'null' THEN NULL ELSE {ntp} END AS hb_ntp_sync")
    bad.append(f"(k_ntp_sync NOT IN ('absent', 'null') AND ({ntp}) IS NULL)")
    df = df.selectExpr(
        "*",
        *hb,
        f"{' OR '.join(bad)} AS hb_bad",
        """CASE WHEN t_cast.outcome = 'bad_measure' OR h_cast.outcome = 'bad_measure' THEN 'bad_measure'
                WHEN t_cast.outcome = 'bad_value' OR h_cast.outcome = 'bad_value' THEN 'bad_value'
                ELSE 'ok' END AS measure_outcome""",
    )

    registry = registry_keys(devices)
    df = df.join(registry, df["topic_device"] == registry["reg_mac"], "left")
    registered = "registered_since IS NOT NULL AND topic_device != ''"
    if registry_by_arrival:
        registered += " AND registered_since <= received_at"
    df = df.selectExpr("*", f"{registered} AS registered")
    reason = """CASE WHEN NOT topic_valid THEN 'bad_topic'
        WHEN NOT routed THEN 'unsupported_type'
        WHEN NOT json_ok THEN 'bad_json'
        WHEN NOT id_ok THEN 'id_mismatch'
        WHEN topic_device = '' OR (topic_type = 'data' AND NOT reading_valid) THEN 'missing_field'
        WHEN topic_type = 'data' AND measure_outcome = 'bad_measure' THEN 'bad_measure'
        WHEN NOT registered THEN 'unknown_device'
        WHEN topic_type = 'data' AND NOT repaired AND norm.bad THEN 'bad_timestamp'
        WHEN topic_type = 'heartbeat' AND k_timestamp != 'absent' AND norm.bad THEN 'bad_timestamp'
        WHEN topic_type = 'data' AND measure_outcome = 'bad_value' THEN 'bad_value'
        WHEN topic_type = 'heartbeat' AND hb_bad THEN 'bad_value' END"""
    time = """CASE WHEN topic_type = 'data' AND repaired THEN received_at
        WHEN topic_type = 'heartbeat' AND k_timestamp = 'absent' THEN received_at
        ELSE norm.time END"""
    df = df.selectExpr(
        "*",
        f"{reason} AS reason",
        "topic_device AS device_mac_addr",
        "CASE topic_type WHEN 'data' THEN 'reading' WHEN 'heartbeat' THEN 'heartbeat' END AS branch",
    )
    accepted_data = "reason IS NULL AND topic_type = 'data'"
    accepted_hb = "reason IS NULL AND topic_type = 'heartbeat'"
    return df.selectExpr(
        "*",
        f"CASE WHEN reason IS NULL THEN {time} END AS time",
        f"CASE WHEN {accepted_data} THEN t_cast.value END AS temperature",
        f"CASE WHEN {accepted_data} THEN h_cast.value END AS humidity",
        *[f"CASE WHEN {accepted_hb} THEN hb_{n} END AS {n}" for n in [*HEARTBEAT_DEFAULTS, "ntp_sync"]],
    )


def accepted_readings(judged: DataFrame) -> DataFrame:
    """Accepted data messages as readings with their arrival time and number."""
    return judged.where(F.col("reason").isNull() & (F.col("branch") == "reading")).select(
        "time", "device_mac_addr", "temperature", "humidity", "received_at", "seq"
    )


def accepted_heartbeats(judged: DataFrame) -> DataFrame:
    """Accepted heartbeat messages, defaults applied, with their arrival time and number."""
    return judged.where(F.col("reason").isNull() & (F.col("branch") == "heartbeat")).select(
        "time", "device_mac_addr", "rssi", "free_heap", "uptime", "min_heap", "ntp_sync", "received_at", "seq"
    )


def rejected(judged: DataFrame) -> DataFrame:
    """Rejected envelopes with their first failing reason, redelivered copies once."""
    return (
        judged.where(F.col("reason").isNotNull())
        .select("topic", "payload", "received_at", "seq", "reason")
        .dropDuplicates(["seq"])
    )
