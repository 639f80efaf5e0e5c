SELECT
    batch_year,
    batch_month,
    count(*) FILTER (rejection_reason = '') AS rows_loaded,
    count(*) FILTER (rejection_reason = '' AND is_suspicious) AS suspicious_rows,
    count(*) FILTER (rejection_reason = '' AND passenger_count IS NULL) AS null_passenger_rows,
    sum(total_amount) FILTER (rejection_reason = '') AS revenue
FROM judged_trips
GROUP BY ALL
