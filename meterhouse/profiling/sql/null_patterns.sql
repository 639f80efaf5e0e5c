WITH patterned AS (
    SELECT
        concat_ws(
            ',',
            if(vendorid IS NULL, 'vendorid', NULL),
            if(tpep_pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
            if(tpep_dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
            if(passenger_count IS NULL, 'passenger_count', NULL),
            if(trip_distance IS NULL, 'trip_distance', NULL),
            if(ratecodeid IS NULL, 'ratecodeid', NULL),
            if(store_and_fwd_flag IS NULL, 'store_and_fwd_flag', NULL),
            if(pulocationid IS NULL, 'pulocationid', NULL),
            if(dolocationid IS NULL, 'dolocationid', NULL),
            if(payment_type IS NULL, 'payment_type', NULL),
            if(fare_amount IS NULL, 'fare_amount', NULL),
            if(extra IS NULL, 'extra', NULL),
            if(mta_tax IS NULL, 'mta_tax', NULL),
            if(tip_amount IS NULL, 'tip_amount', NULL),
            if(tolls_amount IS NULL, 'tolls_amount', NULL),
            if(improvement_surcharge IS NULL, 'improvement_surcharge', NULL),
            if(total_amount IS NULL, 'total_amount', NULL),
            if(congestion_surcharge IS NULL, 'congestion_surcharge', NULL),
            if(airport_fee IS NULL, 'airport_fee', NULL),
            if(cbd_congestion_fee IS NULL, 'cbd_congestion_fee', NULL),
            if(request_source IS NULL, 'request_source', NULL)
        ) AS null_columns,
        payment_type::DOUBLE AS payment_type,
        ratecodeid,
        vendorid::DOUBLE AS vendorid
    FROM raw_trips
),
patterns AS (SELECT null_columns, count(*) AS row_count FROM patterned WHERE null_columns != '' GROUP BY ALL),
coded AS (UNPIVOT patterned ON payment_type, ratecodeid, vendorid INTO NAME code_column VALUE code_value),
codes AS (SELECT code_column, code_value, count(*) AS code_rows FROM coded GROUP BY ALL),
pairs AS (SELECT null_columns, code_column, code_value, count(*) AS together FROM coded GROUP BY ALL)
SELECT
    null_columns,
    row_count,
    code_column,
    code_value,
    together / row_count AS pattern_share,
    together / code_rows AS code_share
FROM patterns LEFT JOIN pairs USING (null_columns) LEFT JOIN codes USING (code_column, code_value)
QUALIFY row_number() OVER (
    PARTITION BY null_columns ORDER BY together / (row_count + code_rows - together) DESC, code_column, code_value
) = 1
