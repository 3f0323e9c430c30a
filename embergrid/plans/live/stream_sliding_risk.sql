SELECT region, time_bucket(INTERVAL 30 MINUTE, event_time) - to_minutes(30 * back) AS window_start,
  count(*) AS reading_count, avg(ffwi) AS mean_ffwi, max(ffwi) AS max_ffwi
FROM (SELECT *, unnest(range(6)) AS back FROM $stream)
WHERE valid AND timely AND region IS NOT NULL AND ffwi IS NOT NULL GROUP BY ALL
