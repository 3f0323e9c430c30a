WITH steps AS (
  SELECT *, lead(s) OVER (PARTITION BY latitude, longitude ORDER BY event_time) AS later FROM $series s
), inside AS (
  SELECT *, date_trunc('hour', event_time) + to_hours(ahead) AS grid_time,
    (epoch_us(grid_time) - epoch_us(event_time)) / (epoch_us(later.event_time) - epoch_us(event_time)) AS part
  FROM steps, range(1, 4) hours(ahead)
  WHERE later.event_time <= event_time + INTERVAL 3 HOUR AND grid_time < later.event_time
)
SELECT latitude, longitude, grid_time,
  temperature + part * (later.temperature - temperature) AS temperature,
  humidity + part * (later.humidity - humidity) AS humidity,
  wind_speed + part * (later.wind_speed - wind_speed) AS wind_speed
FROM inside
UNION ALL
SELECT * EXCLUDE (later) FROM steps WHERE event_time = date_trunc('hour', event_time)
