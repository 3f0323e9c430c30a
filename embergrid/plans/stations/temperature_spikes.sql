SELECT latitude, longitude, event_time, temperature,
  lag(temperature) OVER in_order AS previous_temperature,
  lead(temperature) OVER in_order AS next_temperature
FROM $series
WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY event_time)
QUALIFY lag(event_time) OVER in_order >= event_time - INTERVAL 2 HOUR
  AND lead(event_time) OVER in_order <= event_time + INTERVAL 2 HOUR
  AND (temperature - previous_temperature > 12 AND temperature - next_temperature > 12
       OR previous_temperature - temperature > 12 AND next_temperature - temperature > 12)
