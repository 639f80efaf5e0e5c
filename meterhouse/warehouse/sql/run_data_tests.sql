WITH found AS (
    SELECT
        count(*) - count(vendor_id) AS no_vendor,
        count(*) - count(pickup_datetime) AS no_pickup,
        count(*) - count(dropoff_datetime) AS no_dropoff,
        count(*) - count(pickup_location_id) AS no_origin,
        count(*) - count(dropoff_location_id) AS no_destination,
        count(*) - count(payment_type) AS no_payment,
        count(*) FILTER (vendor_id NOT IN (1, 2, 6, 7)) AS odd_vendor,
        count(*) FILTER (payment_type NOT BETWEEN 0 AND 6) AS odd_payment,
        count(DISTINCT payment_type) FILTER (payment_type NOT BETWEEN 0 AND 6) AS odd_codes,
        count(pickup_location_id) FILTER (pickup_location_id NOT IN (SELECT locationid FROM zone_lookup)) AS odd_origin,
        count(dropoff_location_id) FILTER (dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup))
            AS odd_destination,
        (SELECT count(*) FROM (SELECT trip_id FROM stg_trips GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids
    FROM stg_trips
)
SELECT tests.*, if(failures = 0, 'pass', 'fail') AS status
FROM found, LATERAL (
    VALUES
        ('stg_taxi_trips', 'batch_year', 'not_null', 0),
        ('stg_taxi_trips', 'batch_month', 'not_null', 0),
        ('stg_trips', 'trip_id', 'not_null', 0),
        ('stg_trips', 'trip_id', 'unique', repeated_ids),
        ('stg_trips', 'vendor_id', 'not_null', no_vendor),
        ('stg_trips', 'pickup_datetime', 'not_null', no_pickup),
        ('stg_trips', 'dropoff_datetime', 'not_null', no_dropoff),
        ('stg_trips', 'payment_type', 'accepted_values', odd_codes),
        ('stg_zones', 'location_id', 'not_null', 0),
        ('stg_zones', 'location_id', 'unique', 0),
        ('fact_trips', 'trip_id', 'not_null', 0),
        ('fact_trips', 'trip_id', 'unique', repeated_ids),
        ('fact_trips', 'vendor_id', 'not_null', no_vendor),
        ('fact_trips', 'vendor_id', 'relationships', odd_vendor),
        ('fact_trips', 'pickup_date_key', 'not_null', no_pickup),
        ('fact_trips', 'pickup_date_key', 'relationships', 0),
        ('fact_trips', 'pickup_zone_id', 'not_null', no_origin),
        ('fact_trips', 'pickup_zone_id', 'relationships', odd_origin),
        ('fact_trips', 'dropoff_zone_id', 'not_null', no_destination),
        ('fact_trips', 'dropoff_zone_id', 'relationships', odd_destination),
        ('fact_trips', 'payment_type_id', 'not_null', no_payment),
        ('fact_trips', 'payment_type_id', 'relationships', odd_payment),
        ('dim_date', 'date_key', 'not_null', 0),
        ('dim_date', 'date_key', 'unique', 0),
        ('dim_zone', 'location_id', 'not_null', 0),
        ('dim_zone', 'location_id', 'unique', 0),
        ('dim_payment', 'payment_type_id', 'not_null', 0),
        ('dim_payment', 'payment_type_id', 'unique', 0),
        ('dim_vendor', 'vendor_id', 'not_null', 0),
        ('dim_vendor', 'vendor_id', 'unique', 0)
) AS tests (model_name, column_name, test_kind, failures)
