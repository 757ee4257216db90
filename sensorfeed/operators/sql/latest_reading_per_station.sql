-- Each station's latest row; ties to the greater usable temperature, then the smaller id.
WITH k AS (
  SELECT *, upper(trim(station_id)) AS station,
         row_number() OVER (PARTITION BY upper(trim(station_id)) ORDER BY "timestamp" DESC,
           CASE WHEN temperature IS NULL OR isnan(temperature) THEN 1 ELSE 0 END,
           CASE WHEN temperature IS NULL OR isnan(temperature) THEN 0 ELSE -temperature END, id) AS rn
  FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT station, id, "timestamp", temperature, name, latitude, longitude FROM k WHERE rn = 1
