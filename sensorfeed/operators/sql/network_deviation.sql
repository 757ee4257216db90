-- Each station's hourly mean against the median of all stations that hour.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), h AS (SELECT station, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, avg(temperature) AS mean_t FROM r GROUP BY ALL),
m AS (SELECT hour, median(mean_t) AS median_t, count(*) AS stations FROM h GROUP BY hour)
SELECT h.station, h.hour, h.mean_t, m.median_t, m.stations, h.mean_t - m.median_t AS deviation FROM h JOIN m USING (hour)
