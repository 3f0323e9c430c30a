WITH observed AS (FROM $cells), offers AS (
  SELECT event_date, cell_y + dy::INT AS cell_y, cell_x + dx::INT AS cell_x, mean_ffwi, dy * dy + dx * dx AS d2
  FROM observed, range(-2, 3) north(dy), range(-2, 3) east(dx)
)
SELECT event_date, cell_y, cell_x, count(*)::INT AS sources, sum(mean_ffwi / d2) / sum(1 / d2) AS estimated_ffwi
FROM offers ANTI JOIN observed USING (event_date, cell_y, cell_x)
GROUP BY ALL HAVING count(*) >= 3
