WITH days AS (
  SELECT latitude, longitude, event_date, quantile_disc(temperature, 0.5) AS own_temperature
  FROM $history WHERE valid AND on_globe AND event_time IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.*, b.latitude AS other_latitude, b.longitude AS other_longitude, b.own_temperature AS theirs
  FROM days a JOIN days b USING (event_date)
  WHERE abs(a.latitude - b.latitude) < 0.14 AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
), around AS (
  SELECT latitude, longitude, event_date, count(*) AS n, quantile_disc(theirs, 0.5) AS neighbour_temperature
  FROM $distances WHERE distance_m <= 15000 GROUP BY ALL
)
SELECT days.*, coalesce(n, 0)::INT AS neighbours, neighbour_temperature,
  neighbours >= 3 AND abs(own_temperature - neighbour_temperature) > 8 AS suspect
FROM days LEFT JOIN around USING (latitude, longitude, event_date)
