"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed tables (``<folder>/<table>.parquet``) and returns
a DataFrame.  Jobs that write tables or run streams put them in a fresh
folder under the shared ``spark.checkpoint.dir`` and return what they wrote,
read back.  Streams run with ``trigger(availableNow=True)``: they process
everything available and stop, exactly as a scheduled run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfeed import schemas
from sensorfeed.functions.keys import random_uuid
from sensorfeed.functions.timeparts import utc_date
from sensorfeed.operators import combined
from sensorfeed.operators import messages as msg
from sensorfeed.operators import models as mdl
from sensorfeed.operators import polls
from sensorfeed.operators import readings as rd
from sensorfeed.operators import snapshots as snap
from sensorfeed.operators import stations as st
from sensorfeed.operators import topic_stats as ts
from sensorfeed.plans import pipelines as pl
from sensorfeed.sources import topic as topic_io
from sensorfeed.sources.readings_table import DayVersions, ReadingsTable, VersionedTable, write_day_partitions
from sensorfeed.sources.tables import LandedTables
from sensorfeed.streaming import stateful
from sensorfeed.streaming.micro_batches import BatchCounts
from sensorfeed.workspace import new_run_dir, written


def _t(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder)


# --- stored readings -------------------------------------------------------

def scan_readings(spark, folder):
    return rd.scan_readings(_t(spark, folder).stored_readings())


def hourly_station_stats(spark, folder):
    return rd.hourly_station_stats(_t(spark, folder).stored_readings())


def daily_station_extremes(spark, folder):
    return rd.daily_station_extremes(_t(spark, folder).stored_readings())


def top_hottest_stations_daily(spark, folder):
    return rd.top_hottest_stations_daily(_t(spark, folder).stored_readings())


def sliding_window_means(spark, folder):
    return rd.sliding_window_means(_t(spark, folder).stored_readings())


def rolling_24h_mean(spark, folder):
    return rd.rolling_24h_mean(_t(spark, folder).stored_readings())


def diurnal_profile(spark, folder):
    return rd.diurnal_profile(_t(spark, folder).stored_readings())


def latest_reading_per_station(spark, folder):
    return rd.latest_reading_per_station(_t(spark, folder).stored_readings())


def station_reporting_gaps(spark, folder):
    return rd.station_reporting_gaps(_t(spark, folder).stored_readings())


def station_activity_sessions(spark, folder):
    return rd.station_activity_sessions(_t(spark, folder).stored_readings())


def stuck_sensor_runs(spark, folder):
    return rd.stuck_sensor_runs(_t(spark, folder).stored_readings())


def temperature_spikes(spark, folder):
    return rd.temperature_spikes(_t(spark, folder).stored_readings())


def heat_episodes(spark, folder):
    return rd.heat_episodes(_t(spark, folder).stored_readings())


def reading_change_feed(spark, folder):
    return rd.reading_change_feed(_t(spark, folder).stored_readings())


def ewma_temperature(spark, folder):
    return rd.ewma_temperature(_t(spark, folder).stored_readings())


def cooling_degree_hours(spark, folder):
    return rd.cooling_degree_hours(_t(spark, folder).stored_readings())


def station_daily_coverage(spark, folder):
    return rd.station_daily_coverage(_t(spark, folder).stored_readings())


def zscore_outliers(spark, folder):
    return rd.zscore_outliers(_t(spark, folder).stored_readings())


def approx_station_percentiles(spark, folder):
    return rd.approx_station_percentiles(_t(spark, folder).stored_readings())


def reading_quality_flags(spark, folder):
    return rd.reading_quality_flags(_t(spark, folder).stored_readings())


def spatial_grid_means(spark, folder):
    return rd.spatial_grid_means(_t(spark, folder).stored_readings())


def network_deviation(spark, folder):
    return rd.network_deviation(_t(spark, folder).stored_readings())


def hourly_resample_ffill(spark, folder):
    return rd.hourly_resample_ffill(_t(spark, folder).stored_readings())


def interpolate_hourly_gaps(spark, folder):
    return rd.interpolate_hourly_gaps(_t(spark, folder).stored_readings())


def dedupe_stored_readings(spark, folder):
    """Rewrite the readings table without replayed copies, into a new table folder."""
    out = new_run_dir(spark, "deduped-readings")
    rd.dedupe_stored_readings(_t(spark, folder).stored_readings()).write.parquet(out)
    return spark.read.parquet(out)


def partitioned_readings_export(spark, folder):
    """Export the readings table partitioned by UTC day and read the export back."""
    out = new_run_dir(spark, "readings-by-day")
    stored = _t(spark, folder).stored_readings()
    write_day_partitions(rd.scan_readings(stored).withColumn("day", utc_date(F.col("timestamp"))), out)
    return spark.read.schema(schemas.READINGS_DDL + ", day DATE").parquet(out)


def forecast_next_hours(spark, folder):
    return mdl.forecast_next_hours(_t(spark, folder).stored_readings())


def station_profile_clusters(spark, folder):
    return mdl.station_profile_clusters(_t(spark, folder).stored_readings())


def sensor_anomaly_model(spark, folder):
    return mdl.sensor_anomaly_scores(_t(spark, folder).stored_readings())


# --- poll responses --------------------------------------------------------

def successful_responses(spark, folder):
    return snap.successful_responses(_t(spark, folder).poll_responses())


def parse_snapshots(spark, folder):
    return snap.parse_snapshots(_t(spark, folder).poll_responses())


def valid_snapshots(spark, folder):
    return snap.valid_snapshots(_t(spark, folder).poll_responses())


def extract_stations(spark, folder):
    return snap.extract_stations(_t(spark, folder).poll_responses())


def first_item(spark, folder):
    return snap.first_item(_t(spark, folder).poll_responses())


def explode_readings(spark, folder):
    return snap.explode_readings(_t(spark, folder).poll_responses())


def lookup_station(spark, folder):
    return snap.lookup_station(_t(spark, folder).poll_responses())


def carry_forward_station(spark, folder):
    return snap.carry_forward_station(_t(spark, folder).poll_responses())


def assemble_records(spark, folder):
    return snap.assemble_records(_t(spark, folder).poll_responses())


def encode_messages(spark, folder):
    return snap.encode_messages(snap.assemble_records(_t(spark, folder).poll_responses()))


def snapshot_rejections(spark, folder):
    return snap.snapshot_rejections(_t(spark, folder).poll_responses())


def duplicate_station_entries(spark, folder):
    return snap.duplicate_station_entries(_t(spark, folder).poll_responses())


def unknown_station_readings(spark, folder):
    return snap.unknown_station_readings(_t(spark, folder).poll_responses())


def snapshots_to_topic(spark, folder):
    """Shape every landed poll response into messages and publish them to a topic stand-in."""
    out = new_run_dir(spark, "topic-air_temperature")
    return pl.snapshots_to_topic(_t(spark, folder).poll_responses(), landed_path=out)


def snapshots_to_table(spark, folder):
    table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_from_snapshots")
    pl.snapshots_to_table(_t(spark, folder).poll_responses(), table)
    return table.scan()


def changed_snapshots_only(spark, folder):
    return polls.changed_snapshots_only(_t(spark, folder).poll_responses())


def snapshot_station_churn(spark, folder):
    return polls.snapshot_station_churn(_t(spark, folder).poll_responses())


def endpoint_poll_health(spark, folder):
    t = _t(spark, folder)
    return polls.endpoint_poll_health(t.poll_responses(), t.feed_endpoints())


def station_history(spark, folder):
    """Merge the snapshots' station observations into a type-2 dimension table."""
    dim = VersionedTable(spark, new_run_dir(spark, "station-dimension"),
                         "station_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, name STRING, "
                         "latitude DOUBLE, longitude DOUBLE, is_current BOOLEAN")
    merge_station_dimension(dim, _t(spark, folder).poll_responses())
    return dim.current()


def merge_station_dimension(dim: VersionedTable, responses: DataFrame) -> None:
    """Fold new snapshots into the station dimension, closing versions that changed.

    Stored versions re-enter as observations at their start time.  Snapshots that
    are newer than all stored versions give the same history as a rebuild; one that falls within a
    stored version ends it there, and what followed in it is only known to a rebuild.
    """
    new = st.station_history(responses)
    old = dim.current()
    if old.isEmpty():
        dim.replace(new)
        return
    obs = st.station_observations(responses).select("station_id", "obs_time", "name", "latitude", "longitude")
    prior = old.select("station_id", F.col("valid_from").alias("obs_time"), "name", "latitude", "longitude")
    merged = st.versions_from_observations(prior.unionByName(obs))
    dim.replace(merged)


def _history(spark, folder):
    return st.station_history(_t(spark, folder).poll_responses())


def station_renames(spark, folder):
    return st.station_renames(_history(spark, folder))


def station_moves(spark, folder):
    return st.station_moves(_history(spark, folder))


def asof_enrich_stored_readings(spark, folder):
    t = _t(spark, folder)
    return st.asof_enrich_stored_readings(t.stored_readings(), st.station_history(t.poll_responses()))


def nearest_stations(spark, folder):
    return st.nearest_stations(st.current_stations(_history(spark, folder)).cache())


def station_proximity_groups(spark, folder):
    return st.station_proximity_groups(st.current_stations(_history(spark, folder)).cache())


def station_pair_correlation(spark, folder):
    t = _t(spark, folder)
    stations = st.current_stations(st.station_history(t.poll_responses()))
    return st.station_pair_correlation(stations, rd.hourly_station_stats(t.stored_readings()))


def idw_grid_interpolation(spark, folder):
    t = _t(spark, folder)
    stations = st.current_stations(st.station_history(t.poll_responses())).cache()
    return st.idw_grid_interpolation(stations, rd.hourly_station_stats(t.stored_readings()))


# --- topic -----------------------------------------------------------------

def read_topic(spark, folder):
    return topic_io.read_topic(_t(spark, folder).topic_messages())


def dedupe_landed_messages(spark, folder):
    return topic_io.dedupe_landed_messages(_t(spark, folder).topic_messages())


def payload_text(spark, folder):
    return msg.payload_text(read_topic(spark, folder))


def parse_messages(spark, folder):
    return msg.parse_messages(read_topic(spark, folder))


def parse_event_time(spark, folder):
    return msg.parse_event_time(read_topic(spark, folder))


def with_row_id(spark, folder):
    return msg.with_row_id(msg.parse_messages(read_topic(spark, folder)))


def payload_key_drift(spark, folder):
    return msg.payload_key_drift(read_topic(spark, folder))


def quarantine_bad_messages(spark, folder):
    """Store good messages as readings and bad ones, with payload and reason, in a quarantine table."""
    bad_value = F.when(F.col("reason").isNotNull(), F.col("value"))
    classified = written(msg.classify_messages(read_topic(spark, folder)).withColumn("value", bad_value), "classified")
    good_table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_checked").ensure()
    good = classified.where(F.col("reason").isNull())
    good_table.append(good.select(random_uuid().alias("id"), *schemas.PARSED_COLUMNS))
    bad = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    bad.write.parquet(new_run_dir(spark, "quarantine"))
    return classified.select("partition", "offset", "reason", "station_id", "temperature", "timestamp")


def topic_partition_summary(spark, folder):
    return ts.topic_partition_summary(_t(spark, folder).topic_messages())


def consumer_lag(spark, folder):
    t = _t(spark, folder)
    return ts.consumer_lag(t.topic_messages(), t.offset_commits())


def batch_counts(spark, folder):
    t = _t(spark, folder)
    return ts.batch_counts(t.topic_messages(), t.offset_commits())


def busiest_stations(spark, folder):
    return ts.busiest_stations(_t(spark, folder).topic_messages())


def approx_distinct_stations_daily(spark, folder):
    return ts.approx_distinct_stations_daily(_t(spark, folder).topic_messages())


def ingest_delay_quantiles(spark, folder):
    return ts.ingest_delay_quantiles(_t(spark, folder).topic_messages())


def late_message_report(spark, folder):
    return ts.late_message_report(_t(spark, folder).topic_messages())


def read_topic_time_range(spark, folder):
    return ts.read_topic_time_range(_t(spark, folder).topic_messages())


def drop_resent_messages(spark, folder):
    return ts.drop_resent_messages(_t(spark, folder).topic_messages())


def reconcile_topic_with_table(spark, folder):
    t = _t(spark, folder)
    return ts.reconcile_topic_with_table(t.topic_messages(), t.stored_readings())


def merge_current_conditions(spark, folder):
    """Upsert stored rows, then new messages, into a current-conditions table."""
    t = _t(spark, folder)
    table = VersionedTable(spark, new_run_dir(spark, "current-conditions"),
                           "station STRING, timestamp TIMESTAMP, temperature DOUBLE, name STRING, "
                           "latitude DOUBLE, longitude DOUBLE, source STRING")
    for cand in (ts.stored_candidates(t.stored_readings()), ts.message_candidates(t.topic_messages())):
        current = table.current().withColumn("station_id", F.col("station"))
        table.replace(ts.latest_by_station(current.drop("station").unionByName(cand)))
    return table.current()


def publish_topic(spark, folder):
    """Publish every stored reading as an unkeyed JSON message to a topic stand-in."""
    out = new_run_dir(spark, "topic-backfill")
    stored = _t(spark, folder).stored_readings()
    values = snap.encode_messages(stored, keys=[])
    topic_io.publish(values.select(F.lit(None).cast("binary").alias("key"), "value"),
                     schemas.AIR_TEMPERATURE_TOPIC, landed_path=out)
    return spark.read.parquet(out).select("key", "value", "topic")


def append_readings(spark, folder):
    t = _t(spark, folder)
    table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_appended")
    return pl.append_readings(t.stored_readings(), t.topic_messages(), table)


def topic_to_table(spark, folder):
    """Stream the landed topic into a new readings table and read the table back.

    The number of messages of each micro-batch lies beside the table, in ``<its location>-batches``.
    """
    table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_from_topic", by_batch=True)
    counts = BatchCounts(spark, f"{table.location}-batches")
    counts.finish(pl.topic_to_table(_t(spark, folder).topic_stream(), table, new_run_dir(spark, "checkpoint"), counts=counts))
    return table.scan()


def resume_topic_to_table(spark, folder):
    t = _t(spark, folder)
    table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_resumed")
    return pl.resume_from_commits(spark, t.topic_messages(), t.offset_commits(), table,
                                  new_run_dir(spark, "commits"))


def replay_safe_append(spark, folder):
    out = new_run_dir(spark, "readings-by-position")
    q = pl.replay_safe_topic_to_table(_t(spark, folder).topic_stream(), out, new_run_dir(spark, "checkpoint"))
    q.awaitTermination()
    return pl.read_replay_safe_table(spark, out).drop("batch_id")


def rainfall_topic_to_table(spark, folder):
    """Stream topic ``rainfall`` into its own table with its own checkpoint."""
    out = new_run_dir(spark, "rainfall")
    pl.rainfall_topic_to_table(_t(spark, folder).topic_stream(), out, new_run_dir(spark, "checkpoint")).awaitTermination()
    return spark.read.schema("partition INT, offset BIGINT, station_id STRING, rainfall_mm DOUBLE, "
                             "timestamp TIMESTAMP").parquet(out).drop("batch_id")


def stream_station_hourly_stats(spark, folder):
    out = new_run_dir(spark, "hourly-stats")
    stateful.run_station_hourly_stats(_t(spark, folder).topic_stream(), out, new_run_dir(spark, "checkpoint")).awaitTermination()
    return stateful.station_hourly_stats(spark, out)


def stream_current_conditions(spark, folder):
    table = VersionedTable(spark, new_run_dir(spark, "current"), stateful.CURRENT_SCHEMA)
    stateful.run_current_conditions(_t(spark, folder).topic_stream(), table,
                                    new_run_dir(spark, "checkpoint")).awaitTermination()
    return table.current().select("station", "timestamp", "temperature", "name", "latitude", "longitude")


def stream_dedupe_readings(spark, folder):
    days = DayVersions(spark, new_run_dir(spark, "readings-once"), stateful.DEDUPE_SCHEMA)
    stateful.run_dedupe_readings(_t(spark, folder).topic_stream(), days, new_run_dir(spark, "checkpoint")).awaitTermination()
    return days.current().drop("day", "broker_ts")


def stream_watermarked_hourly_stats(spark, folder):
    out = new_run_dir(spark, "hourly-closed")
    stateful.run_watermarked_hourly_means(_t(spark, folder).topic_stream(), out,
                                          new_run_dir(spark, "checkpoint")).awaitTermination()
    return spark.read.schema("station STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, "
                             "mean_t DOUBLE").parquet(out)


# --- several sources -------------------------------------------------------

def backfill_from_snapshots(spark, folder):
    """Append the readings that only the snapshots have to a copy of the readings table; returns what was added."""
    t = _t(spark, folder)
    table = ReadingsTable(spark, new_run_dir(spark, "readings"), name="readings_backfilled").ensure()
    table.append(t.stored_readings())
    added = written(combined.missing_readings(t.poll_responses(), table.scan()), "backfill")
    table.append(added)
    return added


def clean_readings_table(spark, folder):
    """Write the analysts' table of good readings, and the bad messages with their reason beside it."""
    t = _t(spark, folder)
    air = t.topic_messages().where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC).withColumnRenamed("timestamp", "broker_ts")
    # parsed once for both tables
    classified = written(msg.classify_messages(air, keep=["partition", "offset", "broker_ts"]), "classified-messages")
    classified.where("reason is not null").select("partition", "offset", "reason").distinct().write.parquet(
        new_run_dir(spark, "quarantine"))
    return written(combined.clean_readings(classified, st.station_history(t.poll_responses())), "clean-readings")


def hourly_weather_from_topics(spark, folder):
    return combined.hourly_weather(_t(spark, folder).topic_messages())


def merge_mirrored_feeds(spark, folder):
    t = _t(spark, folder)
    return combined.merged_feeds(t.poll_responses(), t.feed_endpoints())
