SELECT CASE WHEN arrival_time < TIMESTAMP '2025-01-05' THEN 1 ELSE 2 END AS run, event_date,
  count(*) AS reading_count, count(DISTINCT (batch_start, region)) AS summary_rows
FROM $stream WHERE valid GROUP BY ALL
