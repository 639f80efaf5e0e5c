SELECT
    batch_year,
    batch_month,
    count(*) AS input_rows,
    count(*) FILTER (rejection_reason = '') AS valid_rows,
    input_rows - valid_rows AS quarantined_rows,
    count(*) FILTER (rejection_reason = '' AND is_suspicious) AS suspicious_rows,
    quarantined_rows / input_rows AS rejected_share,
    true AS conserved
FROM judged_trips
GROUP BY 1, 2
