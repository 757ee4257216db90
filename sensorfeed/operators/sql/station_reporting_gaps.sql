-- Silences of more than 30 minutes between consecutive readings of a station.
WITH p AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp" FROM stored_readings
           WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL),
q AS (SELECT station, lag("timestamp") OVER (PARTITION BY station ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end FROM p)
SELECT station, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM q WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 30
