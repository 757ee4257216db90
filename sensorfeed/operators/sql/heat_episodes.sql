-- Runs of readings at or above 22 degrees lasting at least 60 minutes.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), c AS (SELECT station, "timestamp", min(temperature) AS temperature FROM r GROUP BY station, "timestamp"),
f AS (SELECT *, temperature >= 22.0 AS hot FROM c),
s AS (SELECT *, CASE WHEN lag(hot) OVER w IS NULL OR hot <> lag(hot) OVER w THEN 1 ELSE 0 END AS st FROM f
      WINDOW w AS (PARTITION BY station ORDER BY "timestamp")),
g AS (SELECT *, sum(st) OVER (PARTITION BY station ORDER BY "timestamp") AS seg FROM s),
e AS (SELECT station, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS readings, max(temperature) AS peak
      FROM g WHERE hot GROUP BY station, seg)
SELECT * FROM e WHERE epoch_us(end_ts) - epoch_us(start_ts) >= 3600000000
