SELECT batch_start, count(*) AS records_in, count(*) FILTER (valid) AS valid_readings,
  count(DISTINCT (region, event_date)) FILTER (valid) AS summary_rows
FROM $stream GROUP BY ALL
