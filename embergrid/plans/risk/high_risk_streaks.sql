WITH high_days AS (
  SELECT region, event_date, avg(ffwi) AS mean_ffwi,
    event_date - row_number() OVER (PARTITION BY region ORDER BY event_date)::INT AS spell
  FROM $scored GROUP BY region, event_date HAVING avg(ffwi) >= 30
)
SELECT region, min(event_date) AS first_date, max(event_date) AS last_date, count(*)::INT AS days,
  max(mean_ffwi) AS peak_ffwi
FROM high_days GROUP BY region, spell HAVING count(*) >= 3
