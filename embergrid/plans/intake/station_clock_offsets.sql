SELECT latitude, longitude, quantile_disc(lag, 0.5) AS median_lag_us, count(*) AS records,
  count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 7200000000) AS late,
  median_lag_us < 0 AS clock_fast
FROM (SELECT *, epoch_us(arrival_time) - epoch_us(event_time) AS lag FROM $stream)
WHERE region IS NOT NULL AND lag IS NOT NULL GROUP BY latitude, longitude
