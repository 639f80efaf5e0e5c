WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, request_source, batch_year, batch_month
    ))::DOUBLE
    FROM raw_trips
)
SELECT
    column_name,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value
FROM (SELECT numbers.* FROM (SELECT 1) LEFT JOIN numbers ON true)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
