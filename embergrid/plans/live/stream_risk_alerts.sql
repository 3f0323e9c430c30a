SELECT sequence_no, latitude, longitude, event_time, ffwi,
  CASE WHEN ffwi >= 50 THEN 'raise' ELSE 'clear' END AS action
FROM $stream WHERE valid AND timely AND region IS NOT NULL AND (ffwi >= 50 OR ffwi < 40)
QUALIFY (ffwi >= 50) <> lag(ffwi >= 50, 1, false)
  OVER (PARTITION BY latitude, longitude ORDER BY arrival_time, sequence_no)
