SELECT timestamp_text, latitude, longitude, temperature, humidity, wind_speed, ffwi FROM $history
