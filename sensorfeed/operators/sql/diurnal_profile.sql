-- Mean temperature per station and hour of the day at UTC+2.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), s AS (SELECT station, temperature, epoch_us("timestamp") + 7200000000 AS u FROM r)
SELECT station, CAST((u % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day, count(*) AS n, avg(temperature) AS mean_t,
       count(DISTINCT u // 86400000000) AS days
FROM s GROUP BY ALL
