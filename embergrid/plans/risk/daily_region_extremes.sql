SELECT region, event_date, max(temperature) OVER whole_day AS max_temperature,
  min(humidity) OVER whole_day AS min_humidity, max(wind_speed) OVER whole_day AS max_wind_speed,
  max(ffwi) OVER whole_day AS peak_ffwi,
  event_time AS peak_time, latitude AS peak_latitude, longitude AS peak_longitude
FROM $scored
WINDOW whole_day AS (PARTITION BY region, event_date)
QUALIFY row_number() OVER (whole_day ORDER BY round(ffwi, 6) DESC, event_time, latitude, longitude) = 1
