FROM $daily_region_summary WHERE year = 2025 AND month = 1 AND day = 2
