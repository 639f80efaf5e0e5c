SELECT
    batch_year,
    batch_month,
    year(pickup_date)::INT AS pickup_year,
    pickup_month,
    count(*) AS trips,
    date_diff('month', pickup_date, make_date(batch_year, batch_month, 1))::INT AS months_late,
    count(*) FILTER (rejection_reason NOT LIKE '%,%') AS otherwise_valid,
    bool_or(year(pickup_date) * 100 + pickup_month IN (SELECT batch_year * 100 + batch_month FROM raw_trips))
        AS has_own_batch
FROM judged_trips
WHERE rejection_reason LIKE '%month window%'
GROUP BY 1, 2, 3, 4, 6
