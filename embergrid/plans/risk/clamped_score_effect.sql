SELECT region, count(*) AS reading_count, count(*) FILTER (ffwi = 0) AS at_zero,
  count(*) FILTER (ffwi = 100) AS at_hundred, count(*) - count(ffwi) AS unscored,
  avg(ffwi) AS mean_ffwi, avg(ffwi) FILTER (ffwi NOT IN (0, 100)) AS mean_inside
FROM $history WHERE valid GROUP BY ALL
