-- Every stored row with its UTC day.
SELECT id, station_id, name, latitude, longitude, temperature, "timestamp", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM stored_readings
