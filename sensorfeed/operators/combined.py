"""Tables that join several sources: cleaned and recovered readings, merged feeds, hourly weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed import schemas
from sensorfeed.functions.keys import random_uuid, station_key
from sensorfeed.functions.rows import keep_where
from sensorfeed.functions.timeparts import utc_hour
from sensorfeed.operators import messages as msg
from sensorfeed.operators import snapshots as snap
from sensorfeed.operators.stations import versions_at
from sensorfeed.workspace import written

MIRROR_FEED = "air-temperature-mirror"


def _is_reading(value: str) -> Column:
    return (F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
            & F.col(value).isNotNull() & ~F.isnan(value))


def _first_messages(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per station and reading time: the message that the broker took first."""
    order = F.struct(F.unix_micros("broker_ts"), F.col("partition"), F.col("offset"))
    return parsed.groupBy(station_key(F.col("station_id")).alias("station"), "timestamp").agg(
        F.min_by(F.struct(*columns), order).alias("r")).select("station", "timestamp", "r.*")


def missing_readings(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings of the snapshots that the readings table lacks, each once, as rows for that table.

    A reading is a station at a time in whole milliseconds, as the table holds
    it.  Of several snapshots with the same reading the earliest poll counts.
    """
    records = keep_where(snap.assemble_records(responses), _is_reading("temperature"))
    records = records.join(responses.select("snapshot_id", "polled_at"), "snapshot_id")
    time = F.timestamp_millis(F.unix_millis("timestamp"))
    values = F.struct("station_id", "name", "latitude", "longitude", "temperature")
    order = F.struct(F.unix_micros("polled_at"), F.col("snapshot_id"), F.col("pos"))
    found = records.groupBy(station_key(F.col("station_id")).alias("station"), time.alias("timestamp")).agg(
        F.min_by(values, order).alias("r"))
    known = stored.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        station_key(F.col("station_id")).alias("station"), time.alias("timestamp"))
    return found.join(known, ["station", "timestamp"], "left_anti").select("r.*", "timestamp").select(
        random_uuid().alias("id"), *schemas.PARSED_COLUMNS)


def clean_readings(classified: DataFrame, history: DataFrame) -> DataFrame:
    """Good messages, each reading once, with the station's name and position as the snapshots had them then.

    ``classified`` is :func:`sensorfeed.operators.messages.classify_messages` with
    ``partition``, ``offset`` and ``broker_ts``.  Where no version of the station's history is
    valid at the reading time, the message's own three values stay.
    """
    own = ["partition", "offset", "temperature", "name", "latitude", "longitude"]
    # written, since the join first asks for the last day and then for the rows
    readings = written(_first_messages(keep_where(classified, F.col("reason").isNull()), own), "first-messages")
    joined = versions_at(readings.withColumnRenamed("station", "_key"), history)
    # several spellings of an id may have a version then: the latest wins, then the smallest spelling
    version = F.struct("hist_name", "hist_latitude", "hist_longitude")
    order = F.struct((-F.unix_micros("valid_from")).alias("_latest"), F.col("hist_station_id"))
    best = joined.groupBy("_key", "timestamp", *own).agg(F.min_by(version, order).alias("v"), F.count("valid_from").alias("_n"))
    known = F.col("_n") > 0
    return best.select(
        F.col("_key").alias("station"), "timestamp", "partition", "offset", "temperature",
        *[F.when(known, F.col(f"v.hist_{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "latitude", "longitude")],
        known.alias("from_history"))


def hourly_weather(messages: DataFrame) -> DataFrame:
    """Mean temperature and summed rainfall per station and UTC hour, from both topics; resends count once."""
    sent = messages.withColumnRenamed("timestamp", "broker_ts")

    def side(parsed: DataFrame, value: str, count: str, total: Column) -> DataFrame:
        once = _first_messages(keep_where(parsed, _is_reading(value)), [value])
        return once.groupBy("station", utc_hour(F.col("timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias(count), total)

    air = msg.parse_messages(sent.where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC), keep=["partition", "offset", "broker_ts"])
    rain = msg.parse_rainfall(sent.where(F.col("topic") == schemas.RAINFALL_TOPIC), keep=["partition", "offset", "broker_ts"])
    both = side(air, "temperature", "t_readings", F.avg("temperature").alias("mean_t")).join(
        side(rain, "rainfall_mm", "rain_readings", F.sum("rainfall_mm").alias("rain_mm")), ["station", "hour"], "full")
    zero = F.lit(0).cast("long")
    return both.select("station", "hour", F.coalesce("t_readings", zero).alias("t_readings"), "mean_t",
                       F.coalesce("rain_readings", zero).alias("rain_readings"), "rain_mm")


def merged_feeds(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One reading per station and time from all polled feeds; a mirror only counts where no primary feed has one.

    Of several polls the latest wins.  ``conflict`` marks readings whose
    temperature is not the same everywhere.
    """
    records = keep_where(snap.assemble_records(responses), _is_reading("temperature"))
    polls = responses.select("snapshot_id", "endpoint_id", "polled_at")
    mirrors = endpoints.where(F.col("feed") == MIRROR_FEED).select("endpoint_id", F.lit(True).alias("_mirror")).distinct()
    rows = records.join(polls, "snapshot_id").join(mirrors, "endpoint_id", "left").withColumn(
        "from_mirror", F.coalesce("_mirror", F.lit(False)))
    order = F.struct((~F.col("from_mirror")).alias("_primary"), F.unix_micros("polled_at"), F.col("snapshot_id"), F.col("pos"))
    values = F.struct("endpoint_id", "temperature", "name", "latitude", "longitude", "from_mirror")
    return rows.groupBy(station_key(F.col("station_id")).alias("station"), "timestamp").agg(
        F.max_by(values, order).alias("r"), (F.min("temperature") != F.max("temperature")).alias("conflict"),
    ).select("station", "timestamp", "r.*", "conflict")
