SELECT region, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
  max(temperature) AS max_temperature, min(humidity) AS min_humidity,
  max(wind_speed) AS max_wind_speed, avg(ffwi) AS mean_ffwi
FROM $stream WHERE valid AND timely AND region IS NOT NULL GROUP BY ALL
