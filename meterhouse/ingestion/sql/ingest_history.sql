SELECT
    batch_year,
    batch_month,
    (row_number() OVER batch)::INT AS attempt_no,
    status,
    lag(status) OVER batch AS previous_status,
    row_count,
    try_cast(ingested_at AS TIMESTAMP) AS attempted_at,
    error_text
FROM ingestion_log
WINDOW batch AS (PARTITION BY batch_year, batch_month ORDER BY attempt_seq)
