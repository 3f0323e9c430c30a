WITH lags AS (
  SELECT date_trunc('hour', arrival_time) AS arrival_hour,
    epoch_us(arrival_time) - epoch_us(event_time) AS lag
  FROM $stream
)
SELECT arrival_hour, count(*) AS records, count(*) - count(lag) AS untimed,
  count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 7200000000) AS late,
  list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_us,
  list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag_us,
  max(lag) AS max_lag_us
FROM lags GROUP BY arrival_hour
