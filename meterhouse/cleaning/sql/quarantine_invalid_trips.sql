SELECT * EXCLUDE (is_suspicious) FROM judged_trips WHERE rejection_reason != ''
