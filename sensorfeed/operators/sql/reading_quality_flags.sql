-- Each stored row's first defect, or good.
WITH d AS (SELECT *, min(id) OVER (PARTITION BY station_id, name, latitude, longitude, temperature, "timestamp") AS first_id FROM stored_readings)
SELECT id, CASE
  WHEN station_id IS NULL AND name IS NULL AND latitude IS NULL AND longitude IS NULL AND temperature IS NULL AND "timestamp" IS NULL THEN 'empty'
  WHEN coalesce(trim(station_id), '') = '' THEN 'no_station'
  WHEN "timestamp" IS NULL THEN 'no_time'
  WHEN temperature IS NULL OR isnan(temperature) THEN 'no_temperature'
  WHEN temperature < -60 OR temperature > 60 THEN 'out_of_range'
  WHEN latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'no_position'
  WHEN station_id <> upper(trim(station_id)) THEN 'id_format'
  WHEN id <> first_id THEN 'duplicate'
  ELSE 'good' END AS flag
FROM d
