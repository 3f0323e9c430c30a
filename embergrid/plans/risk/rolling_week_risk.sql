WITH days AS (SELECT region, event_date, sum(ffwi) AS total, count(*) AS n FROM $scored GROUP BY ALL)
SELECT d.region, d.event_date, d.total / d.n AS mean_ffwi,
  max(e.total / e.n) FILTER (e.event_date = d.event_date - 1) AS previous_ffwi,
  sum(e.total) / sum(e.n) AS week_ffwi, count(*)::INT AS week_days
FROM days d JOIN days e ON e.region = d.region AND d.event_date - e.event_date BETWEEN 0 AND 6
GROUP BY d.region, d.event_date, d.total, d.n
