WITH layered AS (
    SELECT *, 'bronze' AS layer, true AS inside FROM judged_trips
    UNION ALL
    SELECT *, 'fact', rejection_reason = '' FROM judged_trips
),
measured AS (
    SELECT *, 'positive_revenue' AS assertion, total_amount AS measure FROM layered
    UNION ALL
    SELECT *, 'valid_trip_duration', trip_duration_minutes FROM layered
)
SELECT
    batch_year,
    batch_month,
    layer,
    assertion,
    count(*) FILTER (inside) AS checked_rows,
    count(*) FILTER (inside AND measure < 0) AS failures,
    count(*) FILTER (inside AND measure = 0) AS zero_rows,
    if(failures = 0, 'pass', 'fail') AS status
FROM measured
GROUP BY 1, 2, 3, 4
