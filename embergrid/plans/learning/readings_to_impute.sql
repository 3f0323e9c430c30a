-- The readings whose humidity is estimated: those without one, and the check readings.
SELECT DISTINCT event_time, latitude, longitude, temperature, humidity, wind_speed
FROM $history
WHERE region IS NOT NULL AND event_time IS NOT NULL
  AND temperature BETWEEN -80 AND 80 AND wind_speed BETWEEN 0 AND 50
  AND (humidity IS NULL OR humidity BETWEEN 0 AND 100 AND event_date >= DATE '2025-01-02')
