WITH rolled AS (
  SELECT region, make_date(year, month, day) AS event_date, count(*) AS batches,
    avg(AverageFFWI) AS ffwi, quantile_disc(MedianTemperature, 0.5) AS temperature
  FROM $stream_region_summary GROUP BY ALL
), whole AS (
  SELECT region, event_date, avg(ffwi) AS ffwi, quantile_disc(temperature, 0.5) AS temperature
  FROM $stream WHERE valid GROUP BY ALL
)
SELECT r.region, r.event_date, batches, r.ffwi AS rolled_ffwi, w.ffwi AS true_ffwi,
  r.temperature AS rolled_temperature, w.temperature AS true_temperature
FROM rolled r JOIN whole w
  ON r.region IS NOT DISTINCT FROM w.region AND r.event_date IS NOT DISTINCT FROM w.event_date
