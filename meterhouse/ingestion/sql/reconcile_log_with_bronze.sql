WITH logged AS (
    SELECT batch_year, batch_month, true AS is_logged, arg_max_null(row_count, attempt_seq) AS logged_rows
    FROM ingestion_log
    GROUP BY 1, 2
    HAVING arg_max(status, attempt_seq) = 'success'
),
held AS (SELECT batch_year, batch_month, count(*) AS held_rows FROM raw_trips GROUP BY ALL)
SELECT
    batch_year,
    batch_month,
    logged_rows,
    coalesce(held_rows, 0) AS bronze_rows,
    CASE
        WHEN is_logged IS NULL THEN 'not_logged'
        WHEN bronze_rows = 0 THEN 'no_data'
        WHEN bronze_rows = logged_rows THEN 'match'
        ELSE 'count_differs'
    END AS verdict
FROM logged FULL JOIN held USING (batch_year, batch_month)
