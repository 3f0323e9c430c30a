WITH held AS (
  SELECT latitude, longitude, event_time AS starts, max(ffwi) AS ffwi,
    least(event_time + INTERVAL 1 HOUR,
          lead(event_time) OVER (PARTITION BY latitude, longitude ORDER BY event_time)) AS ends
  FROM $scored GROUP BY latitude, longitude, event_time
), pieces AS (
  SELECT *, epoch_us(least(ends, (event_date + 1)::TIMESTAMP))
            - epoch_us(greatest(starts, event_date::TIMESTAMP)) AS micros
  FROM (SELECT *, unnest([starts::DATE, starts::DATE + 1]) AS event_date FROM held)
)
SELECT latitude, longitude, event_date, sum(micros) / 3600000000 AS covered_hours,
  coalesce(sum(micros) FILTER (ffwi >= 50), 0) / 3600000000 AS high_hours,
  sum(ffwi * micros) / sum(micros) AS weighted_ffwi
FROM pieces WHERE micros > 0 GROUP BY ALL
