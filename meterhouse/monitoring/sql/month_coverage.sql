WITH issues AS (
    SELECT
        batch_year,
        batch_month,
        issue_no,
        make_date(batch_year, batch_month, 1) AS first_day,
        count(*) AS row_count,
        count(*) FILTER (date_trunc('month', tpep_pickup_datetime) = make_date(batch_year, batch_month, 1)) AS in_month,
        histogram(tpep_pickup_datetime::DATE) AS by_day
    FROM (FROM raw_trips UNION ALL BY NAME FROM reissued_trips)
    GROUP BY ALL
)
SELECT
    batch_year,
    batch_month,
    issue_no,
    row_count,
    in_month AS rows_in_month,
    coalesce(array_to_string(list_filter(
        generate_series(1, day(last_day(first_day))),
        lambda d: coalesce(by_day[first_day + d::INT - 1] * day(last_day(first_day)) * 5 < in_month, true)
    ), ','), '') AS missing_days,
    CASE
        WHEN in_month < row_count / 2 THEN 'wrong_month'
        WHEN missing_days != '' THEN 'has_gaps'
        ELSE 'complete'
    END AS verdict
FROM issues
