WITH positions AS (
  SELECT latitude, longitude, count(*) AS reading_count FROM $history WHERE on_globe GROUP BY ALL
), pairs AS (
  SELECT p.latitude, p.longitude, station_id, s.latitude AS other_latitude, s.longitude AS other_longitude
  FROM positions p JOIN stations s ON abs(p.latitude - s.latitude) < 0.01
  WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
), matches AS (
  FROM $distances WHERE distance_m <= 1000
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY round(distance_m, 3), station_id) = 1
)
SELECT latitude, longitude, reading_count, station_id, distance_m
FROM positions LEFT JOIN matches USING (latitude, longitude)
