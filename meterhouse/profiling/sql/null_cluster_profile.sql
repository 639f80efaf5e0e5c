WITH sides AS (
    SELECT
        passenger_count IS NULL AS in_null_cluster,
        coalesce(passenger_count, ratecodeid, congestion_surcharge, airport_fee) IS NULL
            AND store_and_fwd_flag IS NULL AS lacks_all,
        count(*) OVER (PARTITION BY passenger_count IS NULL) AS side_rows,
        payment_type,
        vendorid::BIGINT AS vendorid
    FROM raw_trips
)
SELECT
    in_null_cluster,
    column_name,
    code_value,
    count(*) AS row_count,
    count(*) / max(side_rows) AS side_share,
    count(*) FILTER (lacks_all) AS all_five_null
FROM sides UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (payment_type, vendorid))
GROUP BY ALL
