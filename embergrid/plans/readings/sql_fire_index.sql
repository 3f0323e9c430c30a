SELECT (10 * floor(temperature / 10))::INT AS temperature_band,
  (10 * floor(humidity / 10))::INT AS humidity_band,
  count(*) AS reading_count, count(ffwi) AS scored, avg(ffwi) AS mean_ffwi, max(ffwi) AS max_ffwi
FROM $history WHERE valid GROUP BY ALL
