SELECT * FROM raw_trips WHERE batch_year = 2026 AND batch_month = 6
