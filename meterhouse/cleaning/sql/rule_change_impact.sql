SELECT
    batch_year,
    batch_month,
    current_verdict,
    proposed_verdict,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    count(*) / any_value(batch_rows) AS batch_share
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY batch_year, batch_month) AS batch_rows,
        CASE WHEN rejection_reason != '' THEN 'rejected' WHEN is_suspicious THEN 'flagged' ELSE 'kept' END
            AS current_verdict,
        CASE
            WHEN rejection_reason != '' OR trip_distance < 0 OR tip_amount < 0 THEN 'rejected'
            WHEN is_suspicious OR (trip_distance = 0 AND fare_amount > 0) OR trip_duration_minutes = 0 THEN 'flagged'
            WHEN payment_type != 0 AND (
                passenger_count + ratecodeid + congestion_surcharge + airport_fee IS NULL OR store_and_fwd_flag IS NULL
            ) THEN 'flagged'
            ELSE 'kept'
        END AS proposed_verdict
    FROM judged_trips
)
WHERE current_verdict != proposed_verdict
GROUP BY ALL
