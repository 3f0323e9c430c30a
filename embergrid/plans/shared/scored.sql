-- The stored readings that count towards risk figures.
FROM $history WHERE valid AND region IS NOT NULL AND event_time IS NOT NULL AND ffwi IS NOT NULL
