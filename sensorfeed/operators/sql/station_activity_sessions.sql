-- Sessions of readings separated by silences of more than 30 minutes.
WITH p AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp" FROM stored_readings
           WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY station ORDER BY "timestamp")),
g AS (SELECT *, sum(s) OVER (PARTITION BY station ORDER BY "timestamp") AS seg FROM f)
SELECT station, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings FROM g GROUP BY station, seg
