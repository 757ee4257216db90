-- One-hour windows starting every 15 minutes (UTC): count and mean per station.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
w AS (SELECT station, temperature, (epoch_us("timestamp") // 900000000) * 900 - 900 * k AS s FROM r, range(4) t(k))
SELECT station, to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, count(*) AS n, avg(temperature) AS mean_t
FROM w GROUP BY station, s
