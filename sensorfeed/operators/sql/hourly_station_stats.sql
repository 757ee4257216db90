-- Per station and UTC hour: count, min, max, mean and sample deviation of distinct readings.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature))
SELECT station, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, count(*) AS n, min(temperature) AS min_t, max(temperature) AS max_t,
       avg(temperature) AS mean_t, stddev_samp(temperature) AS sd_t
FROM r GROUP BY ALL
