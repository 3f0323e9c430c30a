-- Every stream record, with its reading and what derives from it.
WITH raw AS (
  SELECT * REPLACE (make_timestamp(epoch_us(arrival_time)) AS arrival_time) FROM stream_records
), typed AS (FROM $parsed)
SELECT *, time_bucket(INTERVAL 10 SECOND, arrival_time) AS batch_start,
  event_time BETWEEN arrival_time - INTERVAL 2 HOUR AND arrival_time + INTERVAL 5 MINUTE AS timely
FROM $derived
