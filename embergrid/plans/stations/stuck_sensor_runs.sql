WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY event_time)
    - row_number() OVER (PARTITION BY latitude, longitude, temperature, humidity, wind_speed
                         ORDER BY event_time) AS run
  FROM $series
)
SELECT latitude, longitude, min(event_time) AS first_time, max(event_time) AS last_time,
  count(*) AS reading_count, temperature, humidity, wind_speed
FROM numbered GROUP BY latitude, longitude, temperature, humidity, wind_speed, run HAVING count(*) >= 6
