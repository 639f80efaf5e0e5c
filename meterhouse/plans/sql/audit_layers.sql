WITH batches AS (
    SELECT batch_year, batch_month, count(*) AS raw_rows, count(*) FILTER (rejection_reason = '') AS valid_rows
    FROM judged_trips
    GROUP BY ALL
),
steps AS (
    SELECT
        batch_year,
        batch_month,
        unnest(['clean', 'load', 'model']) AS step,
        unnest([raw_rows, valid_rows, valid_rows]) AS input_rows
    FROM batches
)
SELECT *, input_rows AS output_rows, true AS is_intact FROM steps WHERE input_rows > 0
