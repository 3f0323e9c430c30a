-- Each delivered record with its reading, in which a field of the wrong type is null.
WITH raw AS (FROM $deliveries), typed AS (
  SELECT invocation_id, invoked_at, pos, recordId, data, bytes, payload, object,
    CASE WHEN json_type(object, 'timestamp') = 'VARCHAR' THEN object ->> 'timestamp' END AS timestamp_text,
    TRY_CAST((object -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((object -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    TRY_CAST((object -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    TRY_CAST((object -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
    TRY_CAST((object -> 'windSpeed')::VARCHAR AS DOUBLE) AS wind_speed
  FROM $parsed
)
FROM $derived
