-- Hourly grid per station, gaps of at most 6 hours filled by linear interpolation.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), h AS (SELECT station, epoch_us("timestamp") // 3600000000 AS hn, avg(temperature) AS mean_t FROM r GROUP BY ALL),
b AS (SELECT station, min(hn) AS lo, max(hn) AS hi FROM h GROUP BY station),
g AS (SELECT station, unnest(range(lo, hi + 1)) AS hn FROM b),
j AS (SELECT g.station, g.hn, h.mean_t FROM g LEFT JOIN h USING (station, hn)),
n AS (SELECT *, last_value(CASE WHEN mean_t IS NOT NULL THEN hn END IGNORE NULLS) OVER (PARTITION BY station ORDER BY hn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
             first_value(CASE WHEN mean_t IS NOT NULL THEN hn END IGNORE NULLS) OVER (PARTITION BY station ORDER BY hn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
      FROM j),
v AS (SELECT n.*, ha.mean_t AS ta, hb.mean_t AS tb FROM n LEFT JOIN h ha ON ha.station = n.station AND ha.hn = n.a
      LEFT JOIN h hb ON hb.station = n.station AND hb.hn = n.b)
SELECT station, to_timestamp(hn * 3600) AS hour, mean_t IS NOT NULL AS observed,
       CASE WHEN mean_t IS NOT NULL THEN mean_t WHEN b - a <= 6 THEN ta + (tb - ta) * (hn - a) / (b - a) END AS temperature
FROM v
