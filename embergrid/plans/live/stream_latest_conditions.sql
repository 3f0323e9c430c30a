SELECT latitude, longitude, sequence_no, event_time, temperature, humidity, wind_speed, ffwi
FROM $stream WHERE valid AND region IS NOT NULL AND event_time <= arrival_time + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY event_time DESC, sequence_no DESC) = 1
