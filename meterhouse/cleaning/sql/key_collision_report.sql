SELECT
    vendorid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    pulocationid,
    dolocationid,
    count(*) AS trips,
    concat_ws(
        ',',
        if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
        if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
        if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
        if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL)
    ) AS differing_fields
FROM valid_trips
GROUP BY ALL
HAVING count(*) > 1
