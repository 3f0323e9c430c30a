WITH hourly AS (
  SELECT *, date_trunc('hour', event_time) AS hour_start FROM $series
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, hour_start ORDER BY event_time DESC) = 1
), mixes AS (
  WITH typed AS (
    SELECT b.latitude, b.longitude, b.hour_start, t, h, w, NULL::VARCHAR AS timestamp_text,
      if(t = 1, b.temperature, a.temperature) AS temperature, if(h = 1, b.humidity, a.humidity) AS humidity,
      if(w = 1, b.wind_speed, a.wind_speed) AS wind_speed
    FROM hourly a JOIN hourly b ON a.latitude = b.latitude AND a.longitude = b.longitude
      AND a.hour_start + INTERVAL 24 HOUR = b.hour_start, range(2) x(t), range(2) y(h), range(2) z(w)
  ) FROM $derived
), pairs AS (
  SELECT region, hour_start, sum(ffwi * (t * h * w - (1 - t) * (1 - h) * (1 - w))) AS ffwi_change,
    sum(ffwi * (2 * t - 1) / if(h = w, 3, 6)) AS temperature_effect,
    sum(ffwi * (2 * h - 1) / if(t = w, 3, 6)) AS humidity_effect,
    sum(ffwi * (2 * w - 1) / if(t = h, 3, 6)) AS wind_effect
  FROM mixes GROUP BY latitude, longitude, region, hour_start HAVING count(ffwi) = 8
)
SELECT region, hour_start::DATE AS event_date, count(*) AS pairs, avg(ffwi_change) AS ffwi_change,
  avg(temperature_effect) AS temperature_effect, avg(humidity_effect) AS humidity_effect,
  avg(wind_effect) AS wind_effect
FROM pairs GROUP BY ALL
