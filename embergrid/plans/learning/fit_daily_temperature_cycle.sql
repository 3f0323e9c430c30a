-- Least squares by removing one regressor after the other.
WITH waves AS (
  SELECT latitude, longitude, temperature AS t,
    sin(2 * pi() * epoch(event_time::TIME) / 86400) AS s, cos(2 * pi() * epoch(event_time::TIME) / 86400) AS c
  FROM $history WHERE valid AND region IS NOT NULL AND event_time IS NOT NULL
  QUALIFY count(DISTINCT hour(event_time)) OVER (PARTITION BY latitude, longitude) >= 12
), apart AS (
  SELECT *, c - s * regr_slope(c, s) OVER (PARTITION BY latitude, longitude) AS c_alone FROM waves
), with_cosine AS (
  SELECT *, regr_slope(t, c_alone) OVER (PARTITION BY latitude, longitude) AS cosine FROM apart
), fitted AS (
  SELECT *, regr_slope(t - cosine * c, s) OVER (PARTITION BY latitude, longitude) AS sine FROM with_cosine
), fits AS (
  SELECT latitude, longitude, count(*) AS reading_count, avg(t - sine * s - cosine * c) AS base_temperature,
    max(sqrt(sine * sine + cosine * cosine)) AS amplitude, stddev_pop(t - sine * s - cosine * c) AS rmse
  FROM fitted GROUP BY ALL
)
SELECT * REPLACE (if(amplitude < 0.0001, 0, amplitude) AS amplitude, if(rmse < 0.0001, 0, rmse) AS rmse)
FROM fits
