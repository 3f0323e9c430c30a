SELECT sequence_no, malformed, timestamp_text, latitude, longitude, temperature, humidity, wind_speed
FROM $stream
