-- Per 0.1-degree cell and UTC day: readings, stations and mean temperature.
WITH d AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature, latitude, longitude FROM stored_readings
           WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
             AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT floor(latitude / 0.1) * 0.1 AS cell_lat, floor(longitude / 0.1) * 0.1 AS cell_lon, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n, count(DISTINCT station) AS stations, avg(temperature) AS mean_t
FROM d GROUP BY ALL
