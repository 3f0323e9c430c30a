WITH highs AS (
  SELECT region, event_time, ffwi,
    event_time > lag(event_time) OVER (PARTITION BY region ORDER BY event_time) + INTERVAL 90 MINUTE AS starts
  FROM $stream WHERE valid AND timely AND region IS NOT NULL AND ffwi >= 50
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY region ORDER BY event_time) AS episode FROM highs
)
SELECT region, min(event_time) AS first_time, max(event_time) AS last_time,
  count(*) AS reading_count, max(ffwi) AS peak_ffwi
FROM numbered GROUP BY region, episode
