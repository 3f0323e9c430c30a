WITH RECURSIVE elevated AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY event_date) AS longest_way FROM $cells WHERE mean_ffwi >= 15
), ways(event_date, cell_y, cell_x, steps) AS (
  SELECT event_date, cell_y, cell_x, 0 FROM elevated WHERE mean_ffwi >= 30
  UNION
  SELECT e.event_date, e.cell_y, e.cell_x, steps + 1
  FROM ways w JOIN elevated e ON e.event_date = w.event_date
   AND abs(e.cell_y - w.cell_y) <= 1 AND abs(e.cell_x - w.cell_x) <= 1
  WHERE mean_ffwi < 30 AND steps < longest_way
)
SELECT event_date, cell_y, cell_x, min(steps) AS step_count
FROM elevated LEFT JOIN ways USING (event_date, cell_y, cell_x) GROUP BY ALL
