-- The features by which regions are clustered.
SELECT region, avg(temperature) AS mean_temperature, stddev_pop(temperature) AS sd_temperature,
  avg(humidity) AS mean_humidity, avg(wind_speed) AS mean_wind_speed
FROM $history WHERE valid AND region IS NOT NULL GROUP BY region HAVING count(*) >= 24
