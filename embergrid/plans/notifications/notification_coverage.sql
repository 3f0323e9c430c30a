WITH notified AS (
  SELECT try(make_date(year::INT, month::INT, day::INT)) AS event_date,
    count(DISTINCT notification_id) AS sent, make_timestamp(epoch_us(max(sent_at))) AS last_sent
  FROM $decode_notifications JOIN file_notifications USING (notification_id) GROUP BY ALL
), measured AS (
  SELECT event_date, count(*) AS n FROM $history WHERE valid GROUP BY ALL
)
SELECT event_date, coalesce(n, 0) AS reading_count, coalesce(sent, 0) AS notifications, last_sent,
  CASE WHEN sent IS NULL THEN 'never_notified' WHEN n IS NULL THEN 'no_readings' ELSE 'served' END AS state
FROM measured FULL JOIN notified USING (event_date) WHERE event_date IS NOT NULL
