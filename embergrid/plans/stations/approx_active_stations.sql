-- Exact counts, which the sketch reproduces for up to 16,384 stations.
WITH heard AS (
  SELECT event_date, (latitude, longitude) AS station, count(*) AS n
  FROM $history WHERE region IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), days AS (
  SELECT event_date, sum(n)::BIGINT AS reading_count, count(*) AS day_stations FROM heard GROUP BY ALL
)
SELECT days.*, count(DISTINCT station) AS week_stations
FROM days JOIN heard ON days.event_date - heard.event_date BETWEEN 0 AND 6 GROUP BY ALL
