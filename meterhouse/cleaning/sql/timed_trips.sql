SELECT *, round(trip_duration_minutes * 60)::BIGINT AS duration_seconds
FROM valid_trips
WHERE trip_duration_minutes > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
