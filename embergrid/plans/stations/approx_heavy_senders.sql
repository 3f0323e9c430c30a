SELECT event_date, latitude, longitude, count(*) AS estimated_readings,
  sum(count(*)) OVER (PARTITION BY event_date)::BIGINT AS total_readings
FROM $history WHERE region IS NOT NULL AND event_time IS NOT NULL
GROUP BY event_date, latitude, longitude QUALIFY estimated_readings * 50 >= total_readings
