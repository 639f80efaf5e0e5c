SELECT
    trip_scope,
    count(is_suspicious) AS trips,
    sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM (VALUES ('all', true), ('all', false), ('not_suspicious', false)) AS scopes (trip_scope, flag)
LEFT JOIN valid_trips ON is_suspicious = flag
GROUP BY ALL
