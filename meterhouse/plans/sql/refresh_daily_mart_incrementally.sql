SELECT
    strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS date_key,
    tpep_pickup_datetime::DATE AS pickup_date,
    isodow(tpep_pickup_datetime) > 5 AS is_weekend,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    sum(tip_amount) AS tips,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)))
        / 60 AS avg_duration_minutes
FROM (
    SELECT * FROM valid_trips ANTI JOIN newest_issues USING (batch_year, batch_month)
    UNION ALL BY NAME
    SELECT * FROM newest_issues WHERE is_valid
)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
