SELECT
    pickup_hour,
    count(batch_year) AS trips,
    sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM (SELECT unnest(range(24))::INT AS pickup_hour) LEFT JOIN valid_trips USING (pickup_hour)
GROUP BY ALL
