WITH pool AS (
  SELECT *, false AS is_new FROM $history
  UNION ALL BY NAME
  SELECT *, true AS is_new FROM $stream WHERE arrival_time >= TIMESTAMP '2025-01-04'
)
SELECT region, year, month, day,
  quantile_disc(wind_speed, 0.5) AS MedianWindSpeed,
  quantile_disc(temperature, 0.5) AS MedianTemperature,
  quantile_disc(humidity, 0.5) AS MedianHumidity,
  avg(ffwi) AS AverageFFWI,
  count(*) FILTER (is_new) AS new_readings,
  CASE new_readings WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM pool WHERE valid GROUP BY region, year, month, day
