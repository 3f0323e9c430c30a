WITH incoming AS (
  FROM $stream WHERE valid AND region IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, event_time
                             ORDER BY arrival_time DESC, sequence_no DESC) = 1
)
SELECT event_time, latitude, longitude,
  coalesce(i.temperature, s.temperature) AS temperature,
  coalesce(i.humidity, s.humidity) AS humidity,
  coalesce(i.wind_speed, s.wind_speed) AS wind_speed,
  CASE WHEN s.temperature IS NULL THEN 'inserted'
       WHEN i.temperature <> s.temperature OR i.humidity <> s.humidity
            OR i.wind_speed <> s.wind_speed THEN 'updated'
       ELSE 'kept' END AS change
FROM $series s FULL JOIN incoming i USING (latitude, longitude, event_time)
