SELECT
    payment_type,
    count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount) AS tips,
    sum(fare_amount) AS fares,
    tips / nullif(fares, 0) AS tip_rate
FROM valid_trips
GROUP BY payment_type
