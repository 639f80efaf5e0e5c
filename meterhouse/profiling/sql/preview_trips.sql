SELECT batch_year, batch_month, row_no::INT AS row_no, * EXCLUDE (batch_year, batch_month, row_no)
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY batch_year, batch_month ORDER BY tpep_pickup_datetime, raw_trips) AS row_no
    FROM raw_trips
)
WHERE row_no <= 10
