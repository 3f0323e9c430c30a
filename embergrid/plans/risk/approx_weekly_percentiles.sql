-- The exact percentiles, to the nearest 0.1.
WITH weeks AS (
  SELECT region, date_trunc('week', event_date)::DATE AS week_start, count(*) AS n,
    list(round_even(ffwi * 10, 0) / 10 ORDER BY ffwi) AS scores
  FROM $scored GROUP BY ALL
)
SELECT region, week_start, n AS reading_count, scores[(50 * n + 99) // 100] AS p50_ffwi,
  scores[(90 * n + 99) // 100] AS p90_ffwi, scores[(97 * n + 99) // 100] AS p97_ffwi
FROM weeks
