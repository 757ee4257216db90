-- Per station and UTC day: high and low and the earliest time each was reached.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), d AS (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM r)
SELECT station, day, count(*) AS n,
       max(temperature) AS max_t, arg_min("timestamp", struct_pack(t := -temperature, e := epoch_us("timestamp"))) AS max_at,
       min(temperature) AS min_t, arg_min("timestamp", struct_pack(t := temperature, e := epoch_us("timestamp"))) AS min_at
FROM d GROUP BY ALL
