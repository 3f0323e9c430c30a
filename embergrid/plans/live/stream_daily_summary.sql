-- Exact figures, which the sketch reproduces for region-days of under 500 readings.
FROM $rebuild_days_from_archive
