WITH editions AS (
    SELECT
        batch_year,
        batch_month,
        issue_no,
        make_date(batch_year, batch_month, 1) AS first_day,
        tpep_pickup_datetime::DATE AS pickup_date,
        total_amount,
        (
            least(fare_amount, total_amount, passenger_count) < 0
            OR tpep_dropoff_datetime < tpep_pickup_datetime
            OR pickup_date NOT BETWEEN first_day - 3 AND last_day(first_day) + 3
        ) IS NOT TRUE AS is_valid
    FROM (FROM raw_trips UNION ALL BY NAME FROM reissued_trips)
),
counted AS (
    SELECT
        batch_year,
        batch_month,
        issue_no,
        first_day,
        count(*) AS all_rows,
        count(*) FILTER (is_valid) AS valid_rows,
        sum(total_amount) FILTER (is_valid) AS revenue,
        histogram(pickup_date) AS by_day
    FROM editions
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        issue_no IS NOT NULL AND len(list_filter(
            range(day(last_day(first_day))),
            lambda d: coalesce(by_day[first_day + d::INT], 0) * day(last_day(first_day)) * 10 < all_rows
        )) > 0 AS is_refused
    FROM counted
),
in_force AS (
    FROM judged
    WHERE NOT is_refused
    QUALIFY row_number() OVER (PARTITION BY first_day ORDER BY issue_no DESC NULLS LAST) = 1
),
batches AS (
    SELECT batch_year, batch_month, count(*) FILTER (is_refused) AS refused_issues FROM judged GROUP BY ALL
)
SELECT
    batch_year,
    batch_month,
    issue_no,
    refused_issues,
    coalesce(all_rows, 0) AS bronze_rows,
    coalesce(all_rows - valid_rows, 0) AS quarantine_rows,
    coalesce(valid_rows, 0) AS silver_rows,
    silver_rows AS staging_rows,
    silver_rows AS fact_rows,
    revenue
FROM batches LEFT JOIN in_force USING (batch_year, batch_month)
