-- The rows that the early warning is tested on.
WITH hours AS (
  SELECT region, date_trunc('hour', event_time) AS hour_start, max(ffwi) AS peak FROM $scored GROUP BY ALL
)
SELECT seen.region, seen.hour_start, later.peak >= 50 AS became_high
FROM hours seen
JOIN hours later ON later.region = seen.region AND later.hour_start = seen.hour_start + INTERVAL 3 HOUR
WHERE seen.hour_start >= TIMESTAMP '2024-12-30'
