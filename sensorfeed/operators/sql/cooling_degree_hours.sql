-- Per station and UTC day: hours with readings and degree-hours of hourly means above 18.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), h AS (SELECT station, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, avg(temperature) AS mean_t FROM r GROUP BY ALL)
SELECT station, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS hours, sum(greatest(0.0, mean_t - 18.0)) AS cdh FROM h GROUP BY ALL
