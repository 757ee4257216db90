"""Per-station streams over the topic: hourly statistics, current conditions, deduplication.

All of them type the messages of topic ``air_temperature`` by the fixed six-field
schema and keep those with a station and a reading time.  Their results do not
depend on how the topic is cut into files and micro-batches, nor on the order of
those: no watermark drops late messages (but for the statistics of closed hours,
which are defined by one), and a message that is landed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorfeed import schemas
from sensorfeed.functions.keys import station_key
from sensorfeed.functions.rows import keep_where
from sensorfeed.functions.timeparts import utc_date, utc_hour
from sensorfeed.operators import messages as msg
from sensorfeed.sources.readings_table import DayVersions, VersionedTable
from sensorfeed.streaming.micro_batches import write_micro_batches
from sensorfeed.streaming.positions import SeenPositions

CURRENT_SCHEMA = (
    "station STRING, timestamp TIMESTAMP, temperature DOUBLE, name STRING, latitude DOUBLE, "
    "longitude DOUBLE, broker_ts TIMESTAMP, partition INT, offset BIGINT"
)
HOURLY_PARTS = "station STRING, hour TIMESTAMP, n BIGINT, min_t DOUBLE, max_t DOUBLE, sum_t DOUBLE, batch_id BIGINT"
DEDUPE_SCHEMA = (
    "station_id STRING, timestamp TIMESTAMP, partition INT, offset BIGINT, temperature DOUBLE, "
    "name STRING, latitude DOUBLE, longitude DOUBLE, broker_ts TIMESTAMP, day DATE"
)
DEDUPE_VALUES = ["partition", "offset", "temperature", "name", "latitude", "longitude", "broker_ts"]


def keyed_readings(messages: DataFrame) -> DataFrame:
    """Typed messages with a station id and a reading time, plus ``station`` and ``broker_ts``."""
    air = messages.where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC).withColumnRenamed("timestamp", "broker_ts")
    parsed = msg.parse_messages(air, keep=["partition", "offset", "broker_ts"])
    kept = keep_where(parsed, F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    return kept.withColumn("station", station_key(F.col("station_id")))


def hourly_parts_writer(folder: str, seen: SeenPositions):
    """foreachBatch writer adding what each micro-batch contributes to every station hour.

    A batch writes only its own contribution, in its own partition, so a late message
    costs one more row and a replayed batch replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        air = batch.where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC)
        k = keyed_readings(seen.fresh(air, batch_id))
        k = keep_where(k, msg.usable_temperature(F.col("temperature")))
        parts = k.groupBy("station", utc_hour(F.col("timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_t"),
            F.max("temperature").alias("max_t"), F.sum("temperature").alias("sum_t"),
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(folder))

    return write


def run_station_hourly_stats(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running hourly statistics in ``folder``; resumes from ``checkpoint``.

    Positions already counted are remembered beside them.
    """
    seen = SeenPositions(stream.sparkSession, f"{folder}-positions")
    return write_micro_batches(stream, hourly_parts_writer(folder, seen), checkpoint, available_now=available_now)


def station_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC hour: count, min, max and mean of all messages so far."""
    parts = spark.read.schema(HOURLY_PARTS).parquet(folder)
    return parts.groupBy("station", "hour").agg(
        F.sum("n").alias("n"), F.min("min_t").alias("min_t"), F.max("max_t").alias("max_t"),
        (F.sum("sum_t") / F.sum("n")).alias("mean_t"),
    )


def _latest(df: DataFrame) -> DataFrame:
    """One row per station: greatest reading time, then broker time, partition, offset."""
    key = F.struct(F.unix_micros("timestamp"), F.unix_micros("broker_ts"), F.col("partition"), F.col("offset"))
    cols = ["timestamp", "temperature", "name", "latitude", "longitude", "broker_ts", "partition", "offset"]
    return df.groupBy("station").agg(F.max_by(F.struct(*cols), key).alias("r")).select(
        "station", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def current_conditions_writer(table: VersionedTable):
    """foreachBatch writer merging the batch's latest reading per station into ``table``.

    A station's row changes only for a reading that sorts later, so a late
    message older than the stored one never replaces it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cand = _latest(keyed_readings(batch))
        table.replace(_latest(table.current().unionByName(cand)))

    return write


def run_current_conditions(stream: DataFrame, table: VersionedTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    return write_micro_batches(stream, current_conditions_writer(table), checkpoint,
                               available_now=available_now)


def dedupe_writer(days: DayVersions):
    """foreachBatch writer storing each reading (station id, reading time) once: its first message in broker order.

    A batch publishes a new version of the days it has readings of, so an earlier message takes the
    place of a stored later one in whatever order they arrive, and running a batch again changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = keyed_readings(batch).withColumn("day", utc_date(F.col("timestamp")))
        new = new.select("station_id", "timestamp", *DEDUPE_VALUES, "day")
        stored = days.current(before=batch_id).join(new.select("day").distinct(), "day", "left_semi")
        order = F.struct(F.unix_micros("broker_ts"), F.col("partition"), F.col("offset"))
        best = new.unionByName(stored).groupBy("station_id", "timestamp", "day").agg(
            F.min_by(F.struct(*DEDUPE_VALUES), order).alias("r"))
        days.publish(best.select("station_id", "timestamp", "r.*", "day"), batch_id)

    return write


def run_dedupe_readings(stream: DataFrame, days: DayVersions, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return write_micro_batches(stream, dedupe_writer(days), checkpoint,
                               available_now=available_now)


def watermarked_hourly_means(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per station and hour window, emitted once the hour closes; later readings are dropped.

    The one watermark is on the reading time; landed copies of a position
    carry the same reading time, so the position dedupe shares it.
    """
    air = stream.where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC)
    parsed = msg.parse_messages(air, keep=["partition", "offset"])
    k = keep_where(parsed, F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
                   & msg.usable_temperature(F.col("temperature")))
    k = k.withColumn("station", station_key(F.col("station_id"))).withWatermark("timestamp", lateness)
    k = k.dropDuplicatesWithinWatermark(["partition", "offset"])
    w = k.groupBy("station", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean_t")
    )
    return w.select("station", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n", "mean_t")


def run_watermarked_hourly_means(stream: DataFrame, folder: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    w = (watermarked_hourly_means(stream).writeStream.outputMode("append").format("parquet")
         .option("path", folder).option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
