SELECT payment_type_id, payment_type_name, count(payment_type) AS trips
FROM payment_names LEFT JOIN valid_trips ON payment_type = payment_type_id
GROUP BY ALL
