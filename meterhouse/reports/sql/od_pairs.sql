SELECT
    pulocationid,
    dolocationid,
    origin.zone_name AS pickup_zone_name,
    destination.zone_name AS dropoff_zone_name,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    avg(trip_distance) AS avg_distance,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid_trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
