WITH runs AS (FROM $stuck_sensor_runs), spikes AS (FROM $temperature_spikes), checked AS (FROM $neighbour_check),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY valid, latitude, longitude, event_time
                               ORDER BY temperature DESC, humidity DESC, wind_speed DESC) AS place
  FROM $history
), judged AS (
  SELECT region, event_date, ffwi,
    CASE WHEN NOT valid THEN 'invalid'
         WHEN event_time IS NULL OR NOT on_globe THEN 'unplaced'
         WHEN place > 1 THEN 'superseded'
         WHEN EXISTS (FROM runs s WHERE s.latitude = r.latitude AND s.longitude = r.longitude
                      AND r.event_time BETWEEN first_time AND last_time) THEN 'stuck'
         WHEN EXISTS (FROM spikes s WHERE s.latitude = r.latitude AND s.longitude = r.longitude
                      AND s.event_time = r.event_time) THEN 'spike'
         WHEN EXISTS (FROM checked s WHERE s.latitude = r.latitude AND s.longitude = r.longitude
                      AND s.event_date = r.event_date AND suspect) THEN 'suspect'
         ELSE 'trusted' END AS verdict
  FROM ranked r
)
SELECT region, event_date,
  count(*) FILTER (verdict = 'invalid') AS invalid, count(*) FILTER (verdict = 'unplaced') AS unplaced,
  count(*) FILTER (verdict = 'superseded') AS superseded, count(*) FILTER (verdict = 'stuck') AS stuck,
  count(*) FILTER (verdict = 'spike') AS spike, count(*) FILTER (verdict = 'suspect') AS suspect,
  count(*) FILTER (verdict = 'trusted') AS trusted,
  avg(ffwi) FILTER (verdict <> 'invalid') AS raw_ffwi, avg(ffwi) FILTER (verdict = 'trusted') AS trusted_ffwi
FROM judged GROUP BY region, event_date
