WITH RECURSIVE zoned AS MATERIALIZED (
  SELECT *, {'date': event_date, 'y': zone_y, 'x': zone_x} AS zone
  FROM $high_risk_zones JOIN $cells USING (event_date, cell_y, cell_x)
), links AS MATERIALIZED (
  SELECT DISTINCT a.zone, b.zone AS other
  FROM zoned a JOIN zoned b USING (cell_y, cell_x) WHERE abs(a.event_date - b.event_date) = 1
), chain(zone, origin) AS (
  SELECT zone, zone FROM zoned
  UNION
  SELECT other, origin FROM chain JOIN links USING (zone) WHERE origin < other
)
SELECT origin.date AS first_date, origin.y AS start_y, origin.x AS start_x, max(event_date) AS last_date,
  count(*) AS cell_days, count(DISTINCT (cell_y, cell_x)) AS cells, max(mean_ffwi) AS peak_ffwi
FROM zoned JOIN (SELECT zone, min(origin) AS origin FROM chain GROUP BY zone) USING (zone)
GROUP BY ALL
