FROM $daily_region_summary s
SEMI JOIN $decode_notifications n ON s.year = n.year::INT AND s.month = n.month::INT AND s.day = n.day::INT
