-- One row per distinct reading, keeping the smallest id and counting copies.
SELECT min(id) AS id, station_id, name, latitude, longitude, temperature, "timestamp", count(*) AS copies
FROM stored_readings GROUP BY station_id, name, latitude, longitude, temperature, "timestamp"
