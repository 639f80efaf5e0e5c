SELECT
    trip_id,
    batch_year,
    batch_month,
    concat_ws(
        ',',
        if(vendor_id IS NULL, 'vendorid', NULL),
        if(pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
        if(dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
        if(pickup_location_id IS NULL, 'pulocationid', NULL),
        if(dropoff_location_id IS NULL, 'dolocationid', NULL),
        if(payment_type IS NULL, 'payment_type', NULL)
    ) AS null_columns
FROM stg_trips
WHERE null_columns != ''
