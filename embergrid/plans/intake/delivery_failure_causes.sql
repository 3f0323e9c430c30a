SELECT date_trunc('hour', make_timestamp(epoch_us(invoked_at))) AS invoked_hour,
  CASE WHEN data IS NULL THEN 'no_data' WHEN bytes IS NULL THEN 'not_base64'
       WHEN payload IS NULL THEN 'not_utf8' WHEN object IS NULL THEN 'not_json_object'
       ELSE 'no_index' END AS cause,
  count(*) AS records, count(DISTINCT invocation_id) AS invocations
FROM $enriched WHERE ffwi IS NULL GROUP BY ALL
