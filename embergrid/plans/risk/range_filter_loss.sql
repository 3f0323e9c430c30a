SELECT region, event_date, count(*) FILTER (valid) AS valid_readings,
  count(*) FILTER (NOT valid) AS hot_readings, avg(ffwi) FILTER (valid) AS kept_ffwi,
  avg(ffwi) AS widened_ffwi
FROM $history
WHERE temperature BETWEEN -80 AND 130 AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 50
GROUP BY ALL HAVING hot_readings > 0
