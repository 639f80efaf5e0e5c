SELECT
    batch_year,
    batch_month,
    vendorid,
    tpep_pickup_datetime,
    pulocationid,
    payment_type,
    concat_ws(
        ',',
        if(passenger_count IS NULL, 'passenger_count', NULL),
        if(ratecodeid IS NULL, 'ratecodeid', NULL),
        if(store_and_fwd_flag IS NULL, 'store_and_fwd_flag', NULL),
        if(congestion_surcharge IS NULL, 'congestion_surcharge', NULL),
        if(airport_fee IS NULL, 'airport_fee', NULL)
    ) AS null_columns
FROM valid_trips
WHERE payment_type != 0 AND null_columns != ''
