-- Every stored row once, unchanged.
SELECT id, station_id, name, latitude, longitude, temperature, "timestamp" FROM stored_readings
