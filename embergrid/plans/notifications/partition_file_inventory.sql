WITH landed AS (
  SELECT d.*, make_timestamp(epoch_us(sent_at)) AS sent, records[pos + 1].s3.object.size AS size
  FROM $decode_notifications d JOIN file_notifications USING (notification_id)
  WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY bucket, object_key
                             ORDER BY sent_at DESC, notification_id DESC, pos DESC) = 1
)
SELECT bucket, year::INT AS year, month::INT AS month, day::INT AS day, count(*) AS files,
  coalesce(sum(size), 0)::BIGINT AS total_bytes, count(*) FILTER (size < 1048576) AS small_files,
  max(sent) AS last_sent
FROM landed GROUP BY ALL
