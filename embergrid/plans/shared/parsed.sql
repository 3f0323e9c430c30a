-- The rows of `raw` with the reading in their payload. `object` is the payload if it is one object.
WITH objects AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
  FROM raw
), judged AS (
  SELECT *, object IS NULL OR len(list_filter(
      json_type(object, ['latitude', 'longitude', 'temperature', 'humidity', 'windSpeed']),
      lambda kind: kind NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))) > 0 AS malformed
  FROM objects
)
SELECT *, CASE WHEN NOT malformed THEN object END AS reading,
  reading ->> 'timestamp' AS timestamp_text,
  (reading ->> 'latitude')::DOUBLE AS latitude,
  (reading ->> 'longitude')::DOUBLE AS longitude,
  (reading ->> 'temperature')::DOUBLE AS temperature,
  (reading ->> 'humidity')::DOUBLE AS humidity,
  (reading ->> 'windSpeed')::DOUBLE AS wind_speed
FROM judged
