SELECT event_date,
  row_number() OVER (PARTITION BY event_date ORDER BY round(avg(ffwi), 6) DESC, region)::INT AS place,
  region, count(*) AS reading_count, avg(ffwi) AS mean_ffwi
FROM $scored GROUP BY event_date, region QUALIFY place <= 10
