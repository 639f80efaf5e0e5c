SELECT
    * EXCLUDE (dispatch_note),
    (
        least(fare_amount, total_amount, passenger_count) < 0
        OR tpep_dropoff_datetime < tpep_pickup_datetime
        OR tpep_pickup_datetime::DATE NOT BETWEEN make_date(batch_year, batch_month, 1) - 3
            AND last_day(make_date(batch_year, batch_month, 1)) + 3
    ) IS NOT TRUE AS is_valid
FROM reissued_trips
QUALIFY issue_no = max(issue_no) OVER (PARTITION BY batch_year, batch_month)
