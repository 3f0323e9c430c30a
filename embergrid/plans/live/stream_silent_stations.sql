WITH records AS (FROM $stream)
SELECT latitude, longitude, arrival_time AS last_heard,
  lead(arrival_time) OVER (PARTITION BY latitude, longitude ORDER BY arrival_time) AS heard_again
FROM records WHERE region IS NOT NULL
QUALIFY coalesce(heard_again, (SELECT max(arrival_time) FROM records)) > last_heard + INTERVAL 3 HOUR
