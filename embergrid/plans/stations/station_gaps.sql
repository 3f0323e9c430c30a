SELECT latitude, longitude, event_time AS gap_start,
  lead(event_time) OVER (PARTITION BY latitude, longitude ORDER BY event_time) AS gap_end,
  (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM $history WHERE region IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_hours > 3
