-- The linked pairs of stations from which offsets are estimated.
WITH hours AS (
  SELECT latitude, longitude, date_trunc('hour', event_time) AS hour, avg(temperature) AS temperature
  FROM $history WHERE valid AND on_globe GROUP BY ALL
), pairs AS (
  SELECT a.latitude, a.longitude, b.latitude AS other_latitude, b.longitude AS other_longitude,
    avg(a.temperature - b.temperature) AS difference
  FROM hours a JOIN hours b USING (hour)
  WHERE (a.latitude, a.longitude) < (b.latitude, b.longitude) AND b.latitude - a.latitude < 0.14
  GROUP BY ALL HAVING count(*) >= 24
)
SELECT * EXCLUDE (distance_m) FROM $distances WHERE distance_m <= 15000
