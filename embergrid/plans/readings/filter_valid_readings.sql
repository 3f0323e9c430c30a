SELECT timestamp_text, latitude, longitude, temperature, humidity, wind_speed FROM $history WHERE valid
