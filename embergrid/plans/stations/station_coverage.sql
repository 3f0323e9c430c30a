SELECT station_id, producer_id, count(DISTINCT date_trunc('hour', event_time))::INT AS hours_heard,
  hours_heard / 504 AS coverage, min(event_time) AS first_heard, max(event_time) AS last_heard
FROM stations
LEFT JOIN (FROM $history WHERE event_date BETWEEN DATE '2024-12-14' AND DATE '2025-01-03')
  USING (latitude, longitude)
GROUP BY station_id, producer_id
