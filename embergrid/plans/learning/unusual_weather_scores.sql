-- The distance as a sum of squares of three uncorrelated residuals.
WITH first_step AS (
  SELECT *, temperature - avg(temperature) OVER r AS t,
    humidity - avg(humidity) OVER r - t * regr_slope(humidity, temperature) OVER r AS h
  FROM $history WHERE valid AND region IS NOT NULL
  WINDOW r AS (PARTITION BY region)
  QUALIFY count(*) OVER r >= 100 AND max(temperature) OVER r > min(temperature) OVER r
    AND max(humidity) OVER r > min(humidity) OVER r AND max(wind_speed) OVER r > min(wind_speed) OVER r
), second_step AS (
  SELECT *, wind_speed - avg(wind_speed) OVER r - t * regr_slope(wind_speed, t) OVER r
            - h * regr_slope(wind_speed, h) OVER r AS w
  FROM first_step WINDOW r AS (PARTITION BY region)
)
SELECT region, timestamp_text, latitude, longitude, temperature, humidity, wind_speed,
  t * t / avg(t * t) OVER r + h * h / avg(h * h) OVER r + w * w / avg(w * w) OVER r AS score
FROM second_step WINDOW r AS (PARTITION BY region)
QUALIFY score > 16.27 AND isfinite(score)
  AND avg(h * h) OVER r / var_pop(humidity) OVER r * avg(w * w) OVER r / var_pop(wind_speed) OVER r >= 0.000001
