WITH expected AS (
  SELECT DISTINCT producer_id, latitude, longitude, event_date
  FROM stations, $working_days WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT producer_id, event_date, count(DISTINCT (latitude, longitude)) AS listed,
  count(DISTINCT (latitude, longitude)) FILTER (event_time IS NOT NULL) AS heard,
  24 - count(DISTINCT hour(event_time))::INT AS dark_hours
FROM expected LEFT JOIN $history USING (latitude, longitude, event_date) GROUP BY ALL
