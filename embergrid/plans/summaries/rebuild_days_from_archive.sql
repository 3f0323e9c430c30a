SELECT region, year, month, day,
  quantile_disc(wind_speed, 0.5) AS MedianWindSpeed,
  quantile_disc(temperature, 0.5) AS MedianTemperature,
  quantile_disc(humidity, 0.5) AS MedianHumidity,
  avg(ffwi) AS AverageFFWI,
  count(*) AS reading_count
FROM $stream WHERE valid GROUP BY ALL
