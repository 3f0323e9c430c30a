WITH raw AS (
  SELECT payload FROM stream_records
  UNION ALL SELECT payload FROM $envelopes
  UNION ALL SELECT payload FROM $deliveries
), typed AS (
  SELECT *, true AS in_history FROM readings UNION ALL BY NAME SELECT *, false AS in_history FROM $parsed
), pool AS (
  SELECT region, event_date, event_time, latitude, longitude, temperature, humidity, wind_speed, ffwi,
    bool_or(in_history) AS in_history
  FROM $derived WHERE valid AND region IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT region, event_date, count(*) AS reading_count, count(*) FILTER (NOT in_history) AS not_in_history,
  avg(ffwi) AS mean_ffwi
FROM pool GROUP BY ALL
