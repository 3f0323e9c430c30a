WITH areas AS (
  SELECT *, unnest([region, floor(latitude)::INT || '_' || floor(longitude)::INT, 'all']) AS area
  FROM $scored WHERE on_globe
), periods AS (
  SELECT *, unnest([strftime(event_date, '%Y-%m-%d'), strftime(event_date, '%Y-%m'), 'all']) AS period
  FROM areas
)
SELECT area, period, count(*) AS reading_count, count(DISTINCT (latitude, longitude)) AS station_count,
  count(*) FILTER (ffwi >= 50) AS high_readings, avg(ffwi) AS mean_ffwi, max(ffwi) AS max_ffwi
FROM periods GROUP BY ALL
