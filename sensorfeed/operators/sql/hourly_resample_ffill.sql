-- Hourly grid per station with the last known hourly mean carried forward.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), h AS (SELECT station, epoch_us("timestamp") // 3600000000 AS hn, avg(temperature) AS mean_t FROM r GROUP BY ALL),
b AS (SELECT station, min(hn) AS lo, max(hn) AS hi FROM h GROUP BY station),
g AS (SELECT station, unnest(range(lo, hi + 1)) AS hn FROM b),
j AS (SELECT g.station, g.hn, h.mean_t FROM g LEFT JOIN h USING (station, hn))
SELECT station, to_timestamp(hn * 3600) AS hour, mean_t IS NOT NULL AS observed,
       last_value(mean_t IGNORE NULLS) OVER w AS temperature,
       to_timestamp(last_value(CASE WHEN mean_t IS NOT NULL THEN hn END IGNORE NULLS) OVER w * 3600) AS filled_from
FROM j WINDOW w AS (PARTITION BY station ORDER BY hn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
