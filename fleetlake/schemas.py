"""Fixed schemas of the landed messages, the registries and the stored series."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("payload", BinaryType()),
        StructField("received_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)

SITES = StructType(
    [
        StructField("id", LongType()),
        StructField("site_ref", StringType()),
        StructField("site_name", StringType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

DEVICES = StructType(
    [
        StructField("id", LongType()),
        StructField("device_mac_addr", StringType()),
        StructField("site_ref", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

SENSOR_DATA = StructType(
    [
        StructField("time", TimestampType()),
        StructField("device_mac_addr", StringType()),
        StructField("temperature", FloatType()),
        StructField("humidity", FloatType()),
        StructField("reception_time", TimestampType()),
    ]
)

DEVICE_HEARTBEATS = StructType(
    [
        StructField("time", TimestampType()),
        StructField("device_mac_addr", StringType()),
        StructField("rssi", IntegerType()),
        StructField("free_heap", IntegerType()),
        StructField("uptime", IntegerType()),
        StructField("min_heap", IntegerType()),
        StructField("ntp_sync", BooleanType()),
        StructField("reception_time", TimestampType()),
    ]
)

SITE_INSERTS = StructType(
    [
        StructField("line_no", LongType()),
        StructField("site_ref", StringType()),
        StructField("site_name", StringType()),
        StructField("description", StringType()),
    ]
)

DEVICE_INSERTS = StructType(
    [
        StructField("line_no", LongType()),
        StructField("device_mac_addr", StringType()),
        StructField("site_ref", StringType()),
    ]
)

TABLES = {
    "messages": MESSAGES,
    "sites": SITES,
    "devices": DEVICES,
    "sensor_data": SENSOR_DATA,
    "device_heartbeats": DEVICE_HEARTBEATS,
    "site_inserts": SITE_INSERTS,
    "device_inserts": DEVICE_INSERTS,
}

# Value columns of each series besides the (device_mac_addr, time) key and reception_time.
READING_VALUES = ["temperature", "humidity"]
HEARTBEAT_VALUES = ["rssi", "free_heap", "uptime", "min_heap", "ntp_sync"]
SERIES_VALUES = {"sensor_data": READING_VALUES, "device_heartbeats": HEARTBEAT_VALUES}
SERIES_SCHEMAS = {"sensor_data": SENSOR_DATA, "device_heartbeats": DEVICE_HEARTBEATS}
