SELECT payment_type, count(*) AS n_records FROM valid_trips WHERE payment_type NOT BETWEEN 0 AND 6 GROUP BY ALL
