-- Runs of at least 20 consecutive readings with one temperature.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), c AS (SELECT station, "timestamp", min(temperature) AS temperature FROM r GROUP BY station, "timestamp"),
f AS (SELECT *, CASE WHEN lag(temperature) OVER w IS NULL OR temperature <> lag(temperature) OVER w THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY station ORDER BY "timestamp")),
g AS (SELECT *, sum(s) OVER (PARTITION BY station ORDER BY "timestamp") AS seg FROM f),
runs AS (SELECT station, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS readings, min(temperature) AS temperature
         FROM g GROUP BY station, seg)
SELECT * FROM runs WHERE readings >= 20
