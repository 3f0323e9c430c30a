-- One valid reading per station and event time.
SELECT latitude, longitude, event_time, temperature, humidity, wind_speed
FROM $history
WHERE valid AND region IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, event_time
                           ORDER BY temperature DESC, humidity DESC, wind_speed DESC) = 1
