SELECT
    strftime(pickup_date, '%Y%m%d')::INT AS date_key,
    pickup_date,
    isodow(pickup_date) > 5 AS is_weekend,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    sum(tip_amount) AS tips,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid_trips
WHERE pickup_date IS NOT NULL
GROUP BY ALL
