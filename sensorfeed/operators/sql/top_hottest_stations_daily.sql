-- Per UTC day, stations by daily maximum with dense ranks up to 10.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), m AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, station, max(temperature) AS max_t FROM r GROUP BY ALL),
k AS (SELECT day, CAST(dense_rank() OVER (PARTITION BY day ORDER BY max_t DESC) AS INTEGER) AS rank, station, max_t FROM m)
SELECT * FROM k WHERE rank <= 10
