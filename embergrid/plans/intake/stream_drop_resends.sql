SELECT DISTINCT event_time, latitude, longitude, temperature, humidity, wind_speed
FROM $stream WHERE valid AND timely AND region IS NOT NULL
