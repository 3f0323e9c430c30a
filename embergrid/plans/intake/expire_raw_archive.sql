WITH judged AS (SELECT *, arrival_time::DATE >= max(arrival_time::DATE) OVER () - 1 AS stays FROM $stream)
SELECT year, month, day, count(*) FILTER (stays) AS records_kept, count(*) FILTER (NOT stays) AS records_moved,
  min(arrival_time) FILTER (stays) AS oldest_kept,
  CASE WHEN bool_and(stays) THEN 'untouched' WHEN bool_or(stays) THEN 'trimmed' ELSE 'dropped' END AS action
FROM judged GROUP BY year, month, day
