SELECT
    batch_year,
    batch_month,
    attempt_seq,
    status,
    row_count,
    error_text,
    status = 'success' AS is_ingested,
    count(*) OVER batch AS attempts,
    count(*) FILTER (status = 'failed') OVER batch AS failed_attempts
FROM ingestion_log
WINDOW batch AS (PARTITION BY batch_year, batch_month)
QUALIFY attempt_seq = max(attempt_seq) OVER batch
