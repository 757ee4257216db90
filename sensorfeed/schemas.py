"""Schemas of the data that flows through the pipeline."""

from pyspark.sql import types as T

# Parse schema of one poll response body.  The two top-level keys are kept as
# VARIANT so that later steps can tell a missing key from an explicit null and
# a JSON number from a numeric-looking string; ``_corrupt_record`` is filled
# for bodies that are not a JSON object (text, arrays, truncated documents).
SNAPSHOT_DOC_SCHEMA = "metadata VARIANT, items VARIANT, _corrupt_record STRING"

# The six fields of one air-temperature message, in message key order.
RECORD_FIELDS = ["station_id", "temperature", "name", "latitude", "longitude", "timestamp"]

# Typed parse schema of one air-temperature message.  Spark keeps partial
# results, so a mistyped field is NULL on its own; ``timestamp`` is a VARIANT so
# the reading time is typed by its JSON kind (text or epoch number).
MESSAGE_TYPED_SCHEMA = (
    "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "temperature DOUBLE, timestamp VARIANT"
)

# Checking parse schema of one air-temperature message.  Numbers are VARIANT as
# well, so no field can fail conversion and ``_corrupt_record`` is filled only
# for payloads that are not JSON objects.
MESSAGE_DOC_SCHEMA = (
    "station_id STRING, name STRING, latitude VARIANT, longitude VARIANT, "
    "temperature VARIANT, timestamp VARIANT, _corrupt_record STRING"
)

# Parse schema of one rainfall message.
RAINFALL_DOC_SCHEMA = "station_id STRING, value VARIANT, timestamp VARIANT, _corrupt_record STRING"

# Typed message columns, in stored-table order.
PARSED_COLUMNS = ["station_id", "name", "latitude", "longitude", "temperature", "timestamp"]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

READINGS_DDL = (
    "id STRING, station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "temperature DOUBLE, timestamp TIMESTAMP"
)

# Columns a Kafka source yields; the landed topic files carry the same ones.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("endpoint_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

AIR_TEMPERATURE_TOPIC = "air_temperature"
RAINFALL_TOPIC = "rainfall"
