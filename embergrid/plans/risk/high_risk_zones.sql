WITH RECURSIVE high AS MATERIALIZED (FROM $cells WHERE mean_ffwi >= 30),
reach(event_date, cell_y, cell_x, origin) AS (
  SELECT event_date, cell_y, cell_x, [cell_y, cell_x] FROM high
  UNION
  SELECT h.event_date, h.cell_y, h.cell_x, origin
  FROM reach r JOIN high h ON h.event_date = r.event_date
   AND abs(h.cell_y - r.cell_y) <= 1 AND abs(h.cell_x - r.cell_x) <= 1 AND origin < [h.cell_y, h.cell_x]
), zones AS (
  SELECT event_date, cell_y, cell_x, min(origin)[1] AS zone_y, min(origin)[2] AS zone_x FROM reach GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY event_date, zone_y, zone_x) AS zone_cells FROM zones
