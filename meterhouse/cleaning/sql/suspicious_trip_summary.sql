SELECT
    batch_year,
    batch_month,
    vendorid,
    count(*) AS trips,
    count(*) FILTER (trip_distance > 100) AS long_distance,
    count(*) FILTER (fare_amount > 500) AS high_fare,
    count(*) FILTER (passenger_count = 0) AS zero_passengers,
    count(*) FILTER (is_suspicious) AS suspicious_trips,
    sum(total_amount) FILTER (is_suspicious) AS suspicious_revenue
FROM valid_trips
GROUP BY ALL
