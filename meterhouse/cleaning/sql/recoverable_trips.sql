SELECT DISTINCT
    * EXCLUDE (rejection_reason) REPLACE (year(pickup_date)::INT AS batch_year, pickup_month AS batch_month)
FROM judged_trips AS stray
WHERE rejection_reason = 'pickup_datetime outside plausible month window'
    AND date_trunc('month', pickup_date) IN (SELECT make_date(batch_year, batch_month, 1) FROM raw_trips)
    AND NOT EXISTS (
        FROM valid_trips AS kept
        WHERE kept.tpep_pickup_datetime = stray.tpep_pickup_datetime
            AND kept.tpep_dropoff_datetime IS NOT DISTINCT FROM stray.tpep_dropoff_datetime
            AND kept.vendorid IS NOT DISTINCT FROM stray.vendorid
            AND kept.pulocationid IS NOT DISTINCT FROM stray.pulocationid
            AND kept.dolocationid IS NOT DISTINCT FROM stray.dolocationid
            AND kept.fare_amount IS NOT DISTINCT FROM stray.fare_amount
            AND kept.trip_distance IS NOT DISTINCT FROM stray.trip_distance
            AND kept.payment_type IS NOT DISTINCT FROM stray.payment_type
    )
