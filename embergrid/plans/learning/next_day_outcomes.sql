-- The rows that the next-day forecast is tested on.
WITH days AS (SELECT region, event_date, avg(ffwi) AS ffwi FROM $scored GROUP BY ALL)
SELECT today.region, today.event_date, today.ffwi AS actual_ffwi, before.ffwi AS previous_ffwi
FROM days today JOIN days before ON before.region = today.region AND before.event_date = today.event_date - 1
WHERE today.event_date >= DATE '2024-12-30'
