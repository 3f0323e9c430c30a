WITH baselines AS (
  SELECT region, list(ffwi ORDER BY ffwi)[(95 * count(*) + 99) // 100] AS baseline_ffwi
  FROM $history WHERE valid AND ffwi IS NOT NULL GROUP BY region HAVING count(*) >= 100
)
SELECT sequence_no, region, ffwi, baseline_ffwi
FROM $stream JOIN baselines USING (region) WHERE valid AND ffwi - baseline_ffwi > 0.000001
