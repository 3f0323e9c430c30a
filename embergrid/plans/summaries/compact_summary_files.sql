-- The file counts hold while each append leaves a single file in a partition.
SELECT year, month, day, count(*) AS summary_rows, count(DISTINCT batch_start) AS batches,
  max(AverageFFWI) AS peak_ffwi, count(DISTINCT hour(batch_start) // 8) AS files_before,
  1::BIGINT AS files_after
FROM $stream_region_summary GROUP BY year, month, day
