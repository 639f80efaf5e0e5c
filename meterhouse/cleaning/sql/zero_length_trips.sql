SELECT
    vendorid,
    payment_type,
    count(*) AS trips,
    count(*) FILTER (meter_only) AS meter_only_trips,
    count(*) FILTER (trip_duration_minutes = 0) AS zero_duration_trips,
    count(*) FILTER (meter_only AND trip_duration_minutes = 0) AS both_trips,
    sum(fare_amount) FILTER (meter_only) AS meter_only_fares
FROM (SELECT *, trip_distance = 0 AND fare_amount > 0 AS meter_only FROM valid_trips)
GROUP BY ALL
