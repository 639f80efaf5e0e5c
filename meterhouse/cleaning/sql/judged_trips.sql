SELECT
    * EXCLUDE (batch_year, batch_month),
    date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
        / 60 AS trip_duration_minutes,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_weekday,
    month(tpep_pickup_datetime)::INT AS pickup_month,
    (trip_distance > 100 OR fare_amount > 500 OR passenger_count = 0) IS TRUE AS is_suspicious,
    concat_ws(
        ', ',
        if(fare_amount < 0, 'negative fare_amount', NULL),
        if(total_amount < 0, 'negative total_amount', NULL),
        if(tpep_dropoff_datetime < tpep_pickup_datetime, 'dropoff before pickup', NULL),
        if(
            tpep_pickup_datetime::DATE NOT BETWEEN make_date(batch_year, batch_month, 1) - 3
                AND last_day(make_date(batch_year, batch_month, 1)) + 3,
            'pickup_datetime outside plausible month window',
            NULL
        ),
        if(passenger_count < 0, 'negative passenger_count', NULL)
    ) AS rejection_reason,
    batch_year,
    batch_month
FROM raw_trips
