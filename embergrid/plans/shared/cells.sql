-- The mean index per day and map cell.
SELECT event_date,
  (split_part(region, '_', 1)::DECIMAL(9, 1) * 10)::INT AS cell_y,
  (split_part(region, '_', 2)::DECIMAL(9, 1) * 10)::INT AS cell_x,
  avg(ffwi) AS mean_ffwi
FROM $scored WHERE on_globe GROUP BY ALL
