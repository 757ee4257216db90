"""The message topic: subscribing to it and publishing to it.

With the Kafka connector on the classpath the topic is a real Kafka topic;
without it, a folder of Parquet files with the Kafka source columns stands in
for the topic, so the same downstream code runs in either case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfeed import schemas

# Longest time a send may block before the producer gives up, in milliseconds.
MAX_BLOCK_MS = 5000
# What one micro-batch reads at most, so that the first one is not the whole topic.
MAX_OFFSETS_PER_TRIGGER = 20_000_000
MAX_FILES_PER_TRIGGER = 64


def kafka_subscribe_options(bootstrap_servers: str, topic: str,
                            max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER,
                            min_partitions: int | None = None) -> dict[str, str]:
    """Options of a Kafka subscription that starts at the earliest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_publish_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka write that blocks a send for at most ``MAX_BLOCK_MS``."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.max.block.ms": str(MAX_BLOCK_MS),
    }


def subscribe(spark: SparkSession, topic: str, bootstrap_servers: str | None = None,
              landed_path: str | None = None, streaming: bool = True,
              **limits) -> DataFrame:
    """Messages of one topic with the source columns, from the earliest offset.

    Give ``bootstrap_servers`` for Kafka, or ``landed_path`` for a folder of
    Parquet files holding the same columns.
    """
    if bootstrap_servers:
        opts = kafka_subscribe_options(bootstrap_servers, topic, **limits)
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    if not landed_path:
        raise ValueError("give bootstrap_servers or landed_path")
    if streaming:
        reader = spark.readStream.schema(schemas.TOPIC_SCHEMA).option(
            "maxFilesPerTrigger", limits.get("max_files_per_trigger", MAX_FILES_PER_TRIGGER))
        df = reader.parquet(landed_path)
    else:
        df = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(landed_path)
    return df.where(F.col("topic") == topic)


def read_topic(messages: DataFrame, topic: str = schemas.AIR_TEMPERATURE_TOPIC) -> DataFrame:
    """One row per broker position of ``topic``, whole-row landed copies removed.

    Rows equal in (topic, partition, offset) are copies of one message, so
    deduplicating on the position keeps every distinct message, null payloads
    and resends at other offsets included.  On a batch table this is one
    aggregation with map-side combining; on a stream use
    :class:`sensorfeed.streaming.positions.SeenPositions`.
    """
    return (
        messages.where(F.col("topic") == topic)
        .dropDuplicates(["topic", "partition", "offset"])
        .select([f.name for f in schemas.TOPIC_SCHEMA.fields])
    )


def dedupe_landed_messages(messages: DataFrame) -> DataFrame:
    """Every topic's messages, one row per (topic, partition, offset)."""
    return messages.dropDuplicates(["topic", "partition", "offset"]).select(
        [f.name for f in schemas.TOPIC_SCHEMA.fields]
    )


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None,
            landed_path: str | None = None) -> None:
    """Write ``key``/``value`` rows to a topic, or append them to its file stand-in."""
    if bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .options(**kafka_publish_options(bootstrap_servers, topic)).save())
        return
    if not landed_path:
        raise ValueError("give bootstrap_servers or landed_path")
    out = messages.select("key", "value", F.lit(topic).alias("topic"))
    out.write.mode("append").parquet(landed_path)
