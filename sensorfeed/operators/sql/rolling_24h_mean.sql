-- Each (station, time) with the mean of distinct values there, and the station's count and mean over (t - 24h, t].
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), c AS (SELECT station, "timestamp", avg(temperature) AS temperature FROM r GROUP BY ALL)
SELECT station, "timestamp", temperature, count(*) OVER w AS n_24h, avg(temperature) OVER w AS mean_24h
FROM c WINDOW w AS (PARTITION BY station ORDER BY epoch_us("timestamp") RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
