SELECT
    year(first_day)::INT AS batch_year,
    month(first_day)::INT AS batch_month,
    strftime(first_day, 'yellow_tripdata_%Y-%m.parquet') AS expected_file,
    if(count(attempt_seq) = 0, 'never_tried', 'last_failed') AS reason,
    count(attempt_seq) AS attempts
FROM generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS months (first_day)
LEFT JOIN ingestion_log AS log ON make_date(log.batch_year, log.batch_month, 1) = first_day
GROUP BY first_day
HAVING arg_max(status, attempt_seq) IS DISTINCT FROM 'success'
