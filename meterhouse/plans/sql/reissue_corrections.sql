WITH signed AS (
    SELECT *, -1 AS copies FROM raw_trips SEMI JOIN newest_issues USING (batch_year, batch_month)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issue_no, is_valid), 1 AS copies
    FROM newest_issues SEMI JOIN raw_trips USING (batch_year, batch_month)
),
changes AS (SELECT * EXCLUDE (copies), sum(copies) AS gained FROM signed GROUP BY ALL HAVING gained != 0),
changed_rides AS (
    SELECT
        batch_year,
        batch_month,
        CASE WHEN bool_and(gained > 0) THEN 'added' WHEN bool_and(gained < 0) THEN 'removed' ELSE 'corrected' END
            AS change_kind,
        concat_ws(
            ',',
            if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
            if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
            if(count(DISTINCT [ratecodeid]) > 1, 'ratecodeid', NULL),
            if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
            if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
            if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
            if(count(DISTINCT [extra]) > 1, 'extra', NULL),
            if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
            if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
            if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
            if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
            if(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
            if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
            if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL),
            if(count(DISTINCT [cbd_congestion_fee]) > 1, 'cbd_congestion_fee', NULL),
            if(count(DISTINCT [request_source]) > 1, 'request_source', NULL)
        ) AS differing_fields,
        sum(gained) AS row_change,
        sum(gained * coalesce(total_amount, 0)) AS amount_change
    FROM changes
    GROUP BY batch_year, batch_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
SELECT
    batch_year,
    batch_month,
    change_kind,
    if(change_kind = 'corrected', differing_fields, NULL) AS corrected_fields,
    count(*) AS rides,
    sum(row_change)::BIGINT AS row_change,
    sum(amount_change) AS amount_change
FROM changed_rides
GROUP BY ALL
