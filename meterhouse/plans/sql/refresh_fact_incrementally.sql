SELECT
    batch_year,
    batch_month,
    strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
    isodow(tpep_pickup_datetime) > 5 AS is_weekend,
    count(*) AS trips,
    sum(total_amount) AS revenue
FROM (
    SELECT * FROM valid_trips ANTI JOIN newest_issues USING (batch_year, batch_month)
    UNION ALL BY NAME
    SELECT * FROM newest_issues WHERE is_valid
)
GROUP BY ALL
