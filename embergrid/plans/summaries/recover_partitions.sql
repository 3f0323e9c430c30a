SELECT year, month, day, count(*) FILTER (year < 2025) AS rows_before, count(*) AS rows_after
FROM $daily_region_summary WHERE year IS NOT NULL GROUP BY year, month, day
