SELECT make_date(year, month, day) AS event_date, count(*) AS summary_rows,
  count(DISTINCT region) AS regions, max(AverageFFWI) AS peak_ffwi, max(batch_start) AS last_batch
FROM $stream_region_summary WHERE year BETWEEN 1000 AND 9999 GROUP BY ALL
