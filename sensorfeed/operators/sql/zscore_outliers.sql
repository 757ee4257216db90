-- Readings more than 4 sample deviations from their station's mean.
WITH r AS (SELECT DISTINCT upper(trim(station_id)) AS station, "timestamp", temperature FROM stored_readings WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)), s AS (SELECT station, count(*) AS n, avg(temperature) AS mean_t, stddev_samp(temperature) AS sd_t FROM r GROUP BY station)
SELECT r.station, r."timestamp", r.temperature, s.mean_t, s.sd_t, (r.temperature - s.mean_t) / s.sd_t AS z
FROM r JOIN s USING (station) WHERE s.n >= 3 AND s.sd_t > 0 AND abs((r.temperature - s.mean_t) / s.sd_t) > 4.0
