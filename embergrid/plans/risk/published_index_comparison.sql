WITH compared AS (
  SELECT region, ffwi, temperature AS t, humidity AS h,
    CASE WHEN h < 10 THEN 0.03229 + 0.281073 * h - 0.000578 * h * t
         WHEN h <= 50 THEN 2.22749 + 0.160107 * h - 0.01478 * t
         ELSE 21.0606 + 0.005565 * h * h - 0.00035 * h * t - 0.483199 * h END / 30 AS x,
    least(100, greatest(0,
      (1 - 2 * x + 1.5 * pow(x, 2) - 0.5 * pow(x, 3)) * sqrt(1 + pow(wind_speed, 2)) / 0.3002)) AS standard
  FROM $history WHERE valid AND region IS NOT NULL AND ffwi IS NOT NULL
)
SELECT region, count(*) AS reading_count, avg(ffwi) AS mean_ffwi, avg(standard) AS mean_standard,
  count(*) FILTER (ffwi >= 50 AND standard >= 50) AS both_high,
  count(*) FILTER (ffwi >= 50 AND standard < 50) AS only_ffwi_high,
  count(*) FILTER (ffwi < 50 AND standard >= 50) AS only_standard_high
FROM compared GROUP BY ALL
