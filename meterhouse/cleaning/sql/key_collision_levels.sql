WITH sizes AS (
    SELECT (8 - 2 * grouping(fare_amount) - grouping(payment_type))::INT AS key_fields, count(*) AS trips
    FROM valid_trips
    GROUP BY
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        ROLLUP ((fare_amount, trip_distance), payment_type)
)
SELECT
    key_fields,
    count(trips) AS distinct_keys,
    count(*) FILTER (trips > 1) AS colliding_keys,
    coalesce(sum(trips) FILTER (trips > 1), 0)::BIGINT AS colliding_trips
FROM (SELECT unnest([5, 7, 8]) AS key_fields) LEFT JOIN sizes USING (key_fields)
GROUP BY ALL
