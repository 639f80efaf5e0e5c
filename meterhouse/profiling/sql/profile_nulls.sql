SELECT
    batch_year,
    batch_month,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count,
    avg(is_null::INT) AS null_share
FROM (
    UNPIVOT (SELECT batch_year, batch_month, COLUMNS(* EXCLUDE (batch_year, batch_month)) IS NULL FROM raw_trips)
    ON COLUMNS(* EXCLUDE (batch_year, batch_month)) INTO NAME column_name VALUE is_null
)
GROUP BY ALL
