"""Analytics over the stored readings table.

Most jobs start from R, the distinct (station, timestamp, temperature) triples
of the table, where ``station`` is the station id trimmed and upper-cased and
rows with a null part or a NaN temperature are left out, so replayed copies of
a reading count once.  Hours and days are UTC whatever the session time zone.

Aggregations rely on map-side partial aggregation, so a station holding a
large share of the rows only adds to the partial buffers.  Jobs that walk a
station's readings in time order (gaps, runs, sessions, spikes, smoothing) use
:mod:`sensorfeed.operators.sequences`, which splits each station by day.  Jobs
on hourly means use plain per-station windows: a station has one row per hour,
so those windows grow with the time span, not with the data volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfeed.functions.keys import station_key
from sensorfeed.functions.timeparts import (
    MICROS_PER_DAY, MICROS_PER_HOUR, seconds_between, shift_hours, utc_date,
    utc_day_number, utc_hour, utc_minute,
)
from sensorfeed.operators import sequences as seq

VALUE_COLUMNS = ["station_id", "name", "latitude", "longitude", "temperature", "timestamp"]


def scan_readings(stored: DataFrame) -> DataFrame:
    """Every stored row once, seven columns unchanged, in no set order."""
    return stored.select("id", *VALUE_COLUMNS)


def distinct_readings(stored: DataFrame) -> DataFrame:
    """R: distinct (station, timestamp, temperature), nothing null, temperature not NaN."""
    return (
        stored.where(
            F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        )
        .select(station_key(F.col("station_id")).alias("station"), "timestamp", "temperature")
        .dropDuplicates(["station", "timestamp", "temperature"])
    )


def _collapsed(stored: DataFrame, how: str, bucket_seconds: int) -> DataFrame:
    """R with one row per (station, timestamp), clustered by (station, day bucket)."""
    r = (
        stored.where(
            F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        )
        .select(station_key(F.col("station_id")).alias("station"), "timestamp", "temperature")
    )
    r = seq.cluster_by_bucket(r, ["station"], "timestamp", bucket_seconds)
    if how == "min":
        agg = F.min("temperature")
    else:
        # Mean of the distinct temperatures seen at one instant.
        agg = F.expr("avg(DISTINCT temperature)")
    return r.groupBy("station", seq.BUCKET, "timestamp").agg(agg.alias("temperature"))


def collapsed_min(stored: DataFrame, bucket_seconds: int = seq.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """R collapsed to one row per (station, timestamp), keeping the smallest temperature."""
    return _collapsed(stored, "min", bucket_seconds)


def collapsed_mean(stored: DataFrame, bucket_seconds: int = seq.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """R collapsed to one row per (station, timestamp), averaging its distinct temperatures."""
    return _collapsed(stored, "mean", bucket_seconds)


def station_times(stored: DataFrame, bucket_seconds: int = seq.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct (station, timestamp) pairs; temperature plays no part."""
    p = stored.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        station_key(F.col("station_id")).alias("station"), "timestamp"
    )
    p = seq.cluster_by_bucket(p, ["station"], "timestamp", bucket_seconds)
    return p.dropDuplicates(["station", seq.BUCKET, "timestamp"])


def hourly_station_stats(stored: DataFrame) -> DataFrame:
    """Per station and UTC hour: count, min, max, mean and sample deviation of R."""
    r = distinct_readings(stored)
    return r.groupBy("station", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temperature").alias("min_t"),
        F.max("temperature").alias("max_t"),
        F.avg("temperature").alias("mean_t"),
        F.stddev_samp("temperature").alias("sd_t"),
    )


def daily_station_extremes(stored: DataFrame) -> DataFrame:
    """Per station and UTC day: high and low with the earliest time each was reached."""
    r = distinct_readings(stored)
    micros = F.unix_micros("timestamp")
    return r.groupBy("station", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("temperature").alias("max_t"),
        F.max_by("timestamp", F.struct(F.col("temperature"), -micros)).alias("max_at"),
        F.min("temperature").alias("min_t"),
        F.min_by("timestamp", F.struct(F.col("temperature"), micros)).alias("min_at"),
    )


def top_hottest_stations_daily(stored: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, stations by daily maximum with dense ranks up to ``k`` (ties kept).

    The window is per day over one row per station, so it is bounded by the
    station count.
    """
    ext = daily_station_extremes(stored)
    w = Window.partitionBy("day").orderBy(F.col("max_t").desc())
    return (
        ext.select("day", "station", "max_t", F.dense_rank().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "station", "max_t")
    )


def sliding_window_means(stored: DataFrame, length: str = "1 hour", every: str = "15 minutes") -> DataFrame:
    """Per station, mean over one-hour windows starting every 15 minutes (UTC aligned)."""
    r = distinct_readings(stored)
    win = F.window("timestamp", length, every)
    return r.groupBy("station", win.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean_t")
    ).select("station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "n", "mean_t")


def rolling_24h_mean(stored: DataFrame) -> DataFrame:
    """Each reading with its station's count and mean over the preceding 24 hours (t-24h, t].

    Rows are partitioned by (station, UTC day); each day also receives a copy
    of the previous day's readings, which is all a 24-hour look-back needs.
    """
    c = collapsed_mean(stored).drop(seq.BUCKET)
    day = utc_day_number(F.col("timestamp"))
    own = c.select("station", "timestamp", "temperature", day.alias("_part"), F.lit(True).alias("_own"))
    halo = c.select("station", "timestamp", "temperature", (day + 1).alias("_part"),
                    F.lit(False).alias("_own"))
    w = (
        Window.partitionBy("station", "_part")
        .orderBy(F.unix_micros("timestamp"))
        .rangeBetween(-(MICROS_PER_DAY - 1), 0)
    )
    return (
        own.unionByName(halo)
        .select("station", "timestamp", "temperature", "_own",
                F.count("temperature").over(w).alias("n_24h"),
                F.avg("temperature").over(w).alias("mean_24h"))
        .where("_own")
        .drop("_own")
    )


def diurnal_profile(stored: DataFrame, utc_offset_hours: float = 2) -> DataFrame:
    """Per station and local hour of day: count, mean and number of contributing days."""
    r = distinct_readings(stored)
    local = shift_hours(F.col("timestamp"), utc_offset_hours)
    hour_of_day = (F.pmod(F.unix_micros(local), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    return r.groupBy("station", hour_of_day.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("mean_t"),
        F.count_distinct(utc_day_number(local)).alias("days"),
    )


def latest_reading_per_station(stored: DataFrame) -> DataFrame:
    """Each station's most recent row; ties to the greater temperature, then the smaller id."""
    d = stored.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "station", station_key(F.col("station_id"))
    )
    bad = F.col("temperature").isNull() | F.isnan("temperature")
    # min_by over a key where smaller means "wins": later time, usable and warmer, smaller id.
    rank_key = F.struct(
        -F.unix_micros("timestamp"),
        bad.cast("int"),
        F.when(bad, F.lit(0.0)).otherwise(-F.col("temperature")),
        F.col("id"),
    )
    row = F.struct("id", "timestamp", "temperature", "name", "latitude", "longitude")
    return d.groupBy("station").agg(F.min_by(row, rank_key).alias("r")).select(
        "station", "r.id", "r.timestamp", "r.temperature", "r.name", "r.latitude", "r.longitude"
    )


def station_reporting_gaps(stored: DataFrame, min_gap_minutes: float = 30) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between consecutive readings of a station."""
    p = seq.with_previous(station_times(stored), ["station"], ["timestamp"], ["timestamp"])
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp")) / 60.0
    return p.where(gap > min_gap_minutes).select(
        "station", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.alias("gap_minutes"),
    )


def station_activity_sessions(stored: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sessions of readings separated by silences of more than ``gap_minutes``."""
    p = seq.with_previous(station_times(stored), ["station"], ["timestamp"], ["timestamp"])
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp")) / 60.0
    p = p.withColumn("_start", F.col("prev_timestamp").isNull() | (gap > gap_minutes))
    p = seq.with_segment_ids(p, ["station"], ["timestamp"], "_start")
    return p.groupBy("station", "segment").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
    ).drop("segment")


def _runs(stored: DataFrame, value: str) -> DataFrame:
    """Collapsed readings with ``segment``: runs of consecutive rows with equal ``value``."""
    c = collapsed_min(stored)
    if value != "temperature":
        raise ValueError(value)
    p = seq.with_previous(c, ["station"], ["timestamp"], ["temperature"])
    p = p.withColumn(
        "_start", F.col("prev_temperature").isNull() | (F.col("temperature") != F.col("prev_temperature"))
    )
    return seq.with_segment_ids(p, ["station"], ["timestamp"], "_start")


def stuck_sensor_runs(stored: DataFrame, min_readings: int = 20) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings with the same temperature."""
    p = _runs(stored, "temperature")
    return (
        p.groupBy("station", "segment")
        .agg(F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
             F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("temperature"))
        .where(F.col("readings") >= min_readings)
        .drop("segment")
    )


def reading_change_feed(stored: DataFrame) -> DataFrame:
    """Readings whose temperature differs from the station's previous reading, and each first one."""
    c = collapsed_min(stored)
    p = seq.with_previous(c, ["station"], ["timestamp"], ["temperature"])
    keep = F.col("prev_temperature").isNull() | (F.col("temperature") != F.col("prev_temperature"))
    return p.where(keep).select("station", "timestamp", "temperature", "prev_temperature")


def temperature_spikes(stored: DataFrame, max_step: float = 8.0, max_interval_hours: float = 2) -> DataFrame:
    """Readings that jump more than ``max_step`` from a previous reading at most ``max_interval_hours`` old."""
    c = collapsed_min(stored)
    p = seq.with_previous(c, ["station"], ["timestamp"], ["timestamp", "temperature"])
    step = F.col("temperature") - F.col("prev_temperature")
    near = seconds_between(F.col("timestamp"), F.col("prev_timestamp")) <= max_interval_hours * 3600.0
    return p.where(F.col("prev_timestamp").isNotNull() & near & (F.abs(step) > max_step)).select(
        "station", "timestamp", "temperature", "prev_timestamp", "prev_temperature", step.alias("step")
    )


def heat_episodes(stored: DataFrame, threshold: float = 22.0, min_duration_minutes: float = 60) -> DataFrame:
    """Maximal runs of readings at or above ``threshold`` lasting at least ``min_duration_minutes``."""
    c = collapsed_min(stored).withColumn("hot", F.col("temperature") >= threshold)
    p = seq.with_previous(c, ["station"], ["timestamp"], ["hot"])
    p = p.withColumn("_start", F.col("prev_hot").isNull() | (F.col("hot") != F.col("prev_hot")))
    p = seq.with_segment_ids(p, ["station"], ["timestamp"], "_start")
    ep = p.where("hot").groupBy("station", "segment").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("peak"),
    )
    return ep.where(seconds_between(F.col("end_ts"), F.col("start_ts")) >= min_duration_minutes * 60.0).drop(
        "segment"
    )


def _smooth_sorted(alpha: float):
    """Per-partition EWMA over rows sorted by (station, bucket, timestamp).

    Each (station, bucket) run starts from its own first reading.  A run that
    goes on in the next Arrow batch starts there from its last smoothed value.
    """
    def run(batches):
        last, value, k = None, 0.0, -1
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[["station", "_bucket"]].reset_index(drop=True)
            temps = pdf["temperature"].reset_index(drop=True)
            goes_on = last is not None and last == tuple(keys.iloc[0])
            if goes_on:
                keys = pd.concat([keys.iloc[:1], keys], ignore_index=True)
                temps = pd.concat([pd.Series([value]), temps], ignore_index=True)
            runs = (keys != keys.shift()).any(axis=1).cumsum()
            local = temps.groupby(runs).ewm(alpha=alpha, adjust=False).mean().to_numpy()
            ks = temps.groupby(runs).cumcount().to_numpy() + (k if goes_on else 0) * (runs == 1).to_numpy()
            last, value, k = tuple(keys.iloc[-1]), local[-1], ks[-1]
            yield pdf.assign(_k=ks[int(goes_on):], _local=local[int(goes_on):])

    return run


def _stitch_buckets(alpha: float):
    """Per-partition fold over (station, bucket) summaries sorted by station and bucket.

    For each bucket, ``_delta`` is the end value of the station's previous
    bucket minus this bucket's first reading (0 for a station's first bucket).
    """
    q = 1.0 - alpha

    def run(batches):
        station, end = None, None
        for pdf in batches:
            deltas = []
            for st, last, n, x0 in zip(pdf["station"].tolist(), pdf["_last"].tolist(),
                                       pdf["_n"].tolist(), pdf["_x0"].tolist()):
                if st != station:
                    station, end = st, last
                    deltas.append(0.0)
                else:
                    deltas.append(end - x0)
                    end = last + (q ** n) * (end - x0)
            yield pd.DataFrame({"station": pdf["station"], "_bucket": pdf["_bucket"], "_delta": deltas})

    return run


def ewma_temperature(stored: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average per station over readings in time order.

    ``ewma`` of the first reading is its temperature; each later one is
    ``alpha * t + (1 - alpha) * previous``, irrespective of the time between
    readings.  Each (station, day) is smoothed from its own first reading in
    one sorted pass per partition; the carry-in from earlier days is then
    added exactly, since changing the start value by ``d`` changes the k-th
    value by ``(1 - alpha)^(k + 1) * d``.  The day-end fold runs over one row
    per station and day.
    """
    q = 1.0 - alpha
    c = collapsed_mean(stored)
    local = c.sortWithinPartitions("station", seq.BUCKET, "timestamp").mapInPandas(
        _smooth_sorted(alpha),
        "station string, _bucket long, timestamp timestamp, temperature double, _k long, _local double",
    )
    summary = local.groupBy("station", seq.BUCKET).agg(
        F.max_by("_local", "_k").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.min_by("temperature", "_k").alias("_x0"),
    )
    deltas = (
        summary.repartition("station")
        .sortWithinPartitions("station", seq.BUCKET)
        .mapInPandas(_stitch_buckets(alpha), "station string, _bucket long, _delta double")
    )
    out = local.join(deltas, on=["station", seq.BUCKET], how="inner")
    ewma = F.col("_local") + F.pow(F.lit(q), F.col("_k") + 1) * F.col("_delta")
    return out.select("station", "timestamp", "temperature", ewma.alias("ewma"))


def cooling_degree_hours(stored: DataFrame, base: float = 18.0) -> DataFrame:
    """Per station and UTC day: hours with readings and degree-hours of hourly means above ``base``."""
    h = hourly_station_stats(stored)
    return h.groupBy("station", utc_date(F.col("hour")).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.greatest(F.lit(0.0), F.col("mean_t") - base)).alias("cdh"),
    )


def station_daily_coverage(stored: DataFrame) -> DataFrame:
    """Per station and UTC day: distinct minutes and hours with readings, minutes over 1440."""
    r = distinct_readings(stored)
    d = r.select("station", utc_date(F.col("timestamp")).alias("day"),
                 utc_minute(F.col("timestamp")).alias("minute"), utc_hour(F.col("timestamp")).alias("hour"))
    return (
        d.groupBy("station", "day")
        .agg(F.count_distinct("minute").alias("minutes"), F.count_distinct("hour").alias("hours"))
        .withColumn("coverage", F.col("minutes") / 1440.0)
    )


def zscore_outliers(stored: DataFrame, z_max: float = 4.0) -> DataFrame:
    """Readings more than ``z_max`` sample deviations from their station's mean over R."""
    r = distinct_readings(stored)
    stats = r.groupBy("station").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("mean_t"),
        F.stddev_samp("temperature").alias("sd_t"),
    ).where((F.col("_n") >= 3) & (F.col("sd_t") > 0))
    z = (F.col("temperature") - F.col("mean_t")) / F.col("sd_t")
    return r.join(stats, "station").where(F.abs(z) > z_max).select(
        "station", "timestamp", "temperature", "mean_t", "sd_t", z.alias("z")
    )


def approx_station_percentiles(stored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per station: exact count and approximate 10th, 50th, 90th percentiles of R.

    ``percentile_approx`` keeps a bounded sketch per station and returns values
    from the data whose rank is within ``n / accuracy`` of the exact rank.
    """
    r = distinct_readings(stored)
    p = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return r.groupBy("station").agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        "station", "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90")
    )


def dedupe_stored_readings(stored: DataFrame) -> DataFrame:
    """One row per distinct reading (six values, nulls and NaN equal), keeping the smallest id."""
    return stored.groupBy(*VALUE_COLUMNS).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", *VALUE_COLUMNS, "copies")


def reading_quality_flags(stored: DataFrame) -> DataFrame:
    """Every stored row with ``flag``: its first defect, or ``good``.

    All copies of a row have the same defects, so the duplicate check only
    concerns rows without one: it compares them with their group's smallest id,
    found by an aggregation (partial, map-side) and a join on the six values.
    """
    t = F.col("temperature")
    lat, lon = F.col("latitude"), F.col("longitude")
    all_null = F.lit(True)
    for c in VALUE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    flag = (
        F.when(all_null, "empty")
        .when(F.coalesce(F.trim("station_id"), F.lit("")) == "", "no_station")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(t.isNull() | F.isnan(t), "no_temperature")
        .when((t < -60) | (t > 60), "out_of_range")
        .when(lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
              "no_position")
        .when(F.col("station_id") != station_key(F.col("station_id")), "id_format")
    )
    defects = stored.withColumn("flag", flag)
    sound = defects.where("flag is null").drop("flag")
    first = sound.groupBy(*VALUE_COLUMNS).agg(F.min("id").alias("_first_id"))
    cond = [sound[c].eqNullSafe(first[c]) for c in VALUE_COLUMNS]
    checked = sound.join(first, cond, "left").select(
        sound["*"], F.when(sound["id"] != first["_first_id"], "duplicate").otherwise("good").alias("flag"))
    return defects.where("flag is not null").select("id", "flag").unionByName(checked.select("id", "flag"))


def spatial_grid_means(stored: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Per 0.1-degree cell (south-west corner) and UTC day: readings, stations and mean."""
    d = stored.where(
        F.col("station_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
        & ~F.isnan("temperature") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(station_key(F.col("station_id")).alias("station"), "timestamp", "temperature", "latitude",
             "longitude").dropDuplicates()
    return d.groupBy(
        (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).alias("cell_lat"),
        (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).alias("cell_lon"),
        utc_date(F.col("timestamp")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("station").alias("stations"),
          F.avg("temperature").alias("mean_t"))


def network_deviation(stored: DataFrame) -> DataFrame:
    """Each station's hourly mean against the median over all stations that hour."""
    h = hourly_station_stats(stored).select("station", "hour", "mean_t")
    med = h.groupBy("hour").agg(
        F.percentile("mean_t", 0.5).alias("median_t"), F.count(F.lit(1)).alias("stations")
    )
    return h.join(med, "hour").select(
        "station", "hour", "mean_t", "median_t", "stations",
        (F.col("mean_t") - F.col("median_t")).alias("deviation"),
    )


def hourly_grid(stored: DataFrame) -> DataFrame:
    """Every station's UTC hours from its first to its last hour with readings, with the hour's mean.

    The grid has one row per station-hour of the span, so the per-station
    windows that fill it are bounded by the span, not the reading volume.
    """
    h = hourly_station_stats(stored).select("station", "hour", "mean_t")
    hour_no = (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("long")
    bounds = h.groupBy("station").agg(F.min(hour_no).alias("_lo"), F.max(hour_no).alias("_hi"))
    grid = bounds.select(
        "station", F.explode(F.sequence("_lo", "_hi")).alias("_h")
    ).select("station", F.timestamp_micros(F.col("_h") * MICROS_PER_HOUR).alias("hour"))
    return grid.join(h, ["station", "hour"], "left")


def hourly_resample_ffill(stored: DataFrame) -> DataFrame:
    """Regular hourly grid per station; hours without readings carry the last known mean."""
    g = hourly_grid(stored)
    w = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    src = F.last(F.when(F.col("mean_t").isNotNull(), F.struct("hour", "mean_t")), ignorenulls=True).over(w)
    return g.select(
        "station", "hour", F.col("mean_t").isNotNull().alias("observed"),
        src["mean_t"].alias("temperature"), src["hour"].alias("filled_from"),
    )


def interpolate_hourly_gaps(stored: DataFrame, max_gap_hours: float = 6) -> DataFrame:
    """Hours without readings filled by linear interpolation between observed neighbours."""
    g = hourly_grid(stored)
    obs = F.when(F.col("mean_t").isNotNull(), F.struct("hour", "mean_t"))
    before = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("station").orderBy("hour").rowsBetween(0, Window.unboundedFollowing)
    g = g.withColumn("_a", F.last(obs, ignorenulls=True).over(before)).withColumn(
        "_b", F.first(obs, ignorenulls=True).over(after)
    )
    span_h = seconds_between(F.col("_b.hour"), F.col("_a.hour")) / 3600.0
    frac = seconds_between(F.col("hour"), F.col("_a.hour")) / 3600.0 / span_h
    interp = F.col("_a.mean_t") + (F.col("_b.mean_t") - F.col("_a.mean_t")) * frac
    temp = F.when(F.col("mean_t").isNotNull(), F.col("mean_t")).when(span_h <= max_gap_hours, interp)
    return g.select("station", "hour", F.col("mean_t").isNotNull().alias("observed"), temp.alias("temperature"))
