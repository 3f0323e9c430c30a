SELECT timestamp_text, latitude, longitude, region, event_time, year, month, day FROM $history
