SELECT
    pulocationid,
    payment_type,
    zone_name,
    payment_type_name,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    sum(tip_amount) AS tips
FROM valid_trips
LEFT JOIN zone_lookup ON locationid = pulocationid
LEFT JOIN payment_names ON payment_type_id = payment_type
GROUP BY ALL
