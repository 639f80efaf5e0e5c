WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                batch_year, batch_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                dolocationid, total_amount
        ) AS copy_no
    FROM raw_trips
),
charges AS (
    SELECT * REPLACE (-total_amount AS total_amount), numbered.total_amount AS charged
    FROM numbered
    WHERE numbered.total_amount > 0
)
SELECT
    batch_year,
    batch_month,
    count(*) FILTER (total_amount < 0) AS reversals,
    count(charged) AS matched_reversals,
    reversals - matched_reversals AS unmatched_reversals,
    coalesce(sum(charged), 0) AS reversed_amount
FROM numbered LEFT JOIN charges USING (
    batch_year, batch_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    total_amount, copy_no
)
GROUP BY 1, 2
