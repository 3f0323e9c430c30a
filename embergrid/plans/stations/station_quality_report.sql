SELECT latitude, longitude, count(*) AS reading_count, count(*) FILTER (valid) AS valid_readings,
  count(*) - count(temperature + humidity + wind_speed) AS missing_measure,
  reading_count - valid_readings - missing_measure AS out_of_range,
  count(*) - count(event_time) AS unreadable_time,
  count(*) - count(DISTINCT (timestamp_text, temperature, humidity, wind_speed)) AS repeats
FROM $history GROUP BY latitude, longitude
