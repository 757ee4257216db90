-- Readings more than 8 degrees from a previous reading at most 2 hours earlier.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), c AS (SELECT station, "timestamp", min(temperature) AS temperature FROM r GROUP BY station, "timestamp"),
p AS (SELECT station, "timestamp", temperature, lag("timestamp") OVER w AS prev_timestamp, lag(temperature) OVER w AS prev_temperature
      FROM c WINDOW w AS (PARTITION BY station ORDER BY "timestamp"))
SELECT station, "timestamp", temperature, prev_timestamp, prev_temperature, temperature - prev_temperature AS step
FROM p WHERE prev_timestamp IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev_timestamp) <= 7200000000
  AND abs(temperature - prev_temperature) > 8.0
