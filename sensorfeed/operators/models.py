"""Per-station models: hourly forecasts, daily-cycle clusters and anomaly scores.

Models are fitted with aggregations over hourly means, which have one row per
station-hour, and with Spark ML's distributed k-means.  Nothing per station is
pulled to the driver except the k cluster centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR
from sensorfeed.operators import readings as rd

HOURS = 24


def _hour_of_day(ts):
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def _cutoff(ts: str):
    return F.to_timestamp(F.lit(ts + "Z"))


def forecast_next_hours(stored: DataFrame, cutoff: str = "2026-05-25 00:00:00", half_life_days: float = 3.0) -> DataFrame:
    """Hourly-mean forecasts from a model fitted on all hours before ``cutoff`` (UTC).

    A forecast is the network's daily cycle at that UTC hour plus the station's
    level, the weighted mean of its distance from that cycle.  A training hour
    counts half as much for every ``half_life_days`` of age, so the level
    follows the weather while older days steady it.  Rows are the hours at or after the cutoff that have
    a mean and a training hour at least 24 hours earlier.
    """
    h = rd.hourly_station_stats(stored).select("station", "hour", "mean_t", _hour_of_day(F.col("hour")).alias("hod"))
    cut = _cutoff(cutoff)
    train = h.where(F.col("hour") < cut)
    cycle = train.groupBy("hod").agg(F.avg("mean_t").alias("_cycle"))
    age = (F.unix_micros(cut) - F.unix_micros("hour")) / F.lit(MICROS_PER_DAY)
    weight = F.pow(F.lit(0.5), age / half_life_days)
    levels = train.join(cycle, "hod").groupBy("station").agg(
        F.min("hour").alias("_first"),
        (F.sum((F.col("mean_t") - F.col("_cycle")) * weight) / F.sum(weight)).alias("_level"),
    )
    overall = train.agg(F.avg("mean_t").alias("_overall"))
    t = h.where(F.col("hour") >= cut).join(levels, "station").where(
        F.col("_first") <= F.col("hour") - F.expr("INTERVAL 24 HOURS")
    )
    t = t.join(cycle, "hod", "left").join(F.broadcast(overall))
    return t.select("station", "hour", (F.coalesce("_cycle", "_overall") + F.col("_level")).alias("forecast"))


def diurnal_vectors(stored: DataFrame, utc_offset_hours: float = 2) -> DataFrame:
    """Stations with all 24 local hours in their diurnal profile, as 24-value arrays."""
    p = rd.diurnal_profile(stored, utc_offset_hours)
    full = p.groupBy("station").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.sort_array(F.collect_list(F.struct("hour_of_day", "mean_t"))).alias("_p"),
    ).where(F.col("_hours") == HOURS)
    return full.select("station", F.transform("_p", lambda x: x["mean_t"]).alias("profile"))


def station_profile_clusters(stored: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Stations clustered by their mean daily temperature cycle.

    Spark ML k-means (k-means|| initialisation) gives the starting centres;
    Lloyd rounds then reassign stations to the nearest centre and recompute
    centres as member means until no station moves, so every station ends
    nearest to its own centroid and no cluster is empty.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = diurnal_vectors(stored).cache()
    n = vec.count()
    if n == 0:
        return vec.sparkSession.createDataFrame([], "station string, cluster int, distance double")
    k = min(k, n)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(
        vec.select(array_to_vector("profile").alias("features"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    def assign(df: DataFrame, cs: list[list[float]]) -> DataFrame:
        dists = F.array(*[
            F.struct(
                F.sqrt(F.aggregate(F.zip_with("profile", F.array(*[F.lit(v) for v in c]),
                                              lambda a, b: (a - b) * (a - b)),
                                   F.lit(0.0), lambda acc, x: acc + x)).alias("d"),
                F.lit(i).alias("c"))
            for i, c in enumerate(cs)
        ])
        return df.withColumn("_best", F.array_min(dists)).withColumn("cluster", F.col("_best.c"))

    seen = set()
    while True:
        a = assign(vec, centres)
        placed = a.agg(F.bit_xor(F.xxhash64("station", "cluster"))).first()[0]
        if placed in seen:  # no station moved: each is nearest to the mean of its own cluster
            break
        seen.add(placed)
        means = a.groupBy("cluster").agg(
            *[F.avg(F.col("profile")[h]).alias(f"h{h}") for h in range(HOURS)]
        ).collect()
        new_centres = {r["cluster"]: [float(r[f"h{h}"]) for h in range(HOURS)] for r in means}
        if len(new_centres) < k:
            # Re-seed an empty cluster with the station farthest from its centre.
            far = a.orderBy(F.col("_best.d").desc()).select("profile").first()[0]
            for i in range(k):
                if i not in new_centres:
                    new_centres[i] = list(map(float, far))
        centres = [new_centres[i] for i in range(k)]
    out = assign(vec, centres)
    return out.select("station", F.col("cluster").cast("int").alias("cluster"), F.col("_best.d").alias("distance"))


def sensor_anomaly_scores(stored: DataFrame, cutoff: str = "2026-05-25 00:00:00", z_max: float = 4.0,
                          min_train: int = 5) -> DataFrame:
    """Score readings at or after ``cutoff`` against the station's normal behaviour before it.

    Normal behaviour is the mean and sample deviation of the station's
    readings (R) at the same UTC hour of day in the training period; a
    reading's score is its absolute z-score, and ``anomaly`` marks scores
    above ``z_max``.  Hours with fewer than ``min_train`` training readings or
    no spread get no score.
    """
    r = rd.distinct_readings(stored).withColumn("hod", _hour_of_day(F.col("timestamp")))
    cut = _cutoff(cutoff)
    base = r.where(F.col("timestamp") < cut).groupBy("station", "hod").agg(
        F.count(F.lit(1)).alias("train_n"), F.avg("temperature").alias("expected"),
        F.stddev_samp("temperature").alias("sd"),
    ).where((F.col("train_n") >= min_train) & (F.col("sd") > 0))
    new = r.where(F.col("timestamp") >= cut)
    s = new.join(base, ["station", "hod"], "left")
    score = F.abs(F.col("temperature") - F.col("expected")) / F.col("sd")
    return s.select("station", "timestamp", "temperature", "expected", "sd", score.alias("score"),
                    F.coalesce(score > z_max, F.lit(False)).alias("anomaly"))
