-- Per station and UTC day: distinct minutes and hours with readings.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature))
SELECT station, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT epoch_us("timestamp") // 60000000) AS minutes,
       count(DISTINCT epoch_us("timestamp") // 3600000000) AS hours,
       count(DISTINCT epoch_us("timestamp") // 60000000) / 1440.0 AS coverage
FROM r GROUP BY ALL
