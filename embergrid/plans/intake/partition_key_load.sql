WITH minutes AS (
  SELECT partition_key, date_trunc('minute', make_timestamp(epoch_us(arrival_time))) AS minute,
    count(*) AS n, sum(coalesce(strlen(payload), 0)) AS bytes
  FROM stream_records GROUP BY ALL
)
SELECT partition_key, sum(n)::BIGINT AS records, sum(n) / sum(sum(n)) OVER () AS share,
  sum(bytes)::BIGINT AS payload_bytes, first(minute ORDER BY n DESC, minute) AS peak_minute,
  max(n) AS peak_records
FROM minutes GROUP BY partition_key
