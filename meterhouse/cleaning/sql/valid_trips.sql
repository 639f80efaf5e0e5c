SELECT * EXCLUDE (rejection_reason) FROM judged_trips WHERE rejection_reason = ''
