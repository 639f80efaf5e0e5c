SELECT
    batch_year,
    batch_month,
    count(*) AS input_rows,
    count(*) FILTER (fare_amount < 0) AS negative_fare,
    count(*) FILTER (trip_distance < 0) AS negative_distance,
    count(*) FILTER (total_amount < 0) AS negative_total,
    count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
    count(*) FILTER (passenger_count <= 0) AS no_passengers
FROM raw_trips
GROUP BY ALL
