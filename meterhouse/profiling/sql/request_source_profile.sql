SELECT
    request_source,
    count(*) AS row_count,
    count(*) FILTER (payment_type = 0) AS flex_fare_rows,
    count(DISTINCT vendorid) AS vendor_count,
    min(batch_year * 100 + batch_month) AS first_batch,
    max(batch_year * 100 + batch_month) AS last_batch
FROM raw_trips
GROUP BY ALL
