SELECT recordId, timestamp_text, latitude, longitude, temperature, humidity, wind_speed, ffwi, event_date
FROM $enriched WHERE recordId IS NOT NULL AND ffwi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recordId ORDER BY invoked_at, invocation_id, pos) = 1
