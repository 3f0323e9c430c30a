WITH resent AS (
  SELECT count(*) - 1 AS copies, (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 6e7 AS minutes
  FROM $stream WHERE region IS NOT NULL AND event_time IS NOT NULL GROUP BY payload HAVING copies > 0
)
SELECT pow(2, ceil(log2(greatest(minutes, 1))))::BIGINT AS within_minutes, count(*) AS payloads,
  sum(copies)::BIGINT AS resends
FROM resent GROUP BY ALL
