WITH numbered AS (
    SELECT
        *,
        rejection_reason = '' AS is_kept,
        vendorid + pulocationid + dolocationid + trip_duration_minutes IS NOT NULL AS is_recognised,
        row_number() OVER (
            PARTITION BY
                vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
                rejection_reason
            ORDER BY batch_year, batch_month
        ) AS copy_no
    FROM judged_trips
),
reversals AS (
    SELECT DISTINCT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        -total_amount AS total_amount, true AS is_reversed
    FROM raw_trips
    WHERE raw_trips.total_amount < 0
)
SELECT
    batch_year,
    batch_month,
    coalesce(sum(total_amount) FILTER (is_kept), 0) AS reported_revenue,
    coalesce(sum(total_amount) FILTER (is_kept AND is_recognised AND copy_no > 1), 0) AS resent_revenue,
    coalesce(sum(total_amount) FILTER (is_kept AND is_reversed AND copy_no = 1), 0) AS reversed_revenue,
    reported_revenue - resent_revenue - reversed_revenue AS net_revenue
FROM numbered LEFT JOIN reversals USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
)
GROUP BY 1, 2
