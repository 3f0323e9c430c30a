-- Exact figures, which the sketch reproduces for regions of under 5,000 readings.
SELECT region, count(*) AS reading_count,
  quantile_disc(wind_speed, 0.5) AS MedianWindSpeed,
  quantile_disc(temperature, 0.5) AS MedianTemperature,
  quantile_disc(humidity, 0.5) AS MedianHumidity,
  avg(ffwi) AS AverageFFWI
FROM $history WHERE valid GROUP BY ALL
