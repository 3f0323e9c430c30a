WITH lines AS (
  SELECT *, (SELECT count(*) FROM stream_records r WHERE r.payload = e.payload) AS copies
  FROM $envelopes e
)
SELECT producer_id, log_file, count(*) AS total_lines,
  count(*) FILTER (payload IS NULL) AS unusable,
  count(payload) FILTER (copies = 0) AS missing,
  count(*) FILTER (copies = 1) AS arrived_once,
  count(*) FILTER (copies > 1) AS arrived_again
FROM lines GROUP BY ALL
