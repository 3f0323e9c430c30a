SELECT region, hour(event_time)::INT AS hour_of_day, count(*) AS reading_count,
  avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
  avg(wind_speed) AS mean_wind_speed, avg(ffwi) AS mean_ffwi, avg((ffwi >= 50)::INT) AS high_share
FROM $scored GROUP BY ALL
