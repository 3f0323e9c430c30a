WITH raw AS (FROM $envelopes), typed AS (FROM $parsed)
SELECT log_file, line_no, partition_key, timestamp_text, latitude, longitude,
  temperature, humidity, wind_speed, event_date
FROM $derived WHERE valid
