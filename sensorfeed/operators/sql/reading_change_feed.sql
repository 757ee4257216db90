-- Readings whose temperature differs from the station's previous reading, and each station's first.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), c AS (SELECT station, "timestamp", min(temperature) AS temperature FROM r GROUP BY station, "timestamp"),
p AS (SELECT station, "timestamp", temperature, lag(temperature) OVER (PARTITION BY station ORDER BY "timestamp") AS prev_temperature FROM c)
SELECT * FROM p WHERE prev_temperature IS NULL OR temperature <> prev_temperature
