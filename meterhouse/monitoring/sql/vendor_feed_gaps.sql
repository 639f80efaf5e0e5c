WITH hours AS (
    SELECT batch_year, batch_month, vendorid, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips
    FROM valid_trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT
        batch_year,
        batch_month,
        vendorid,
        hour + INTERVAL 1 HOUR AS silent_from,
        lead(hour) OVER (PARTITION BY batch_year, batch_month, vendorid ORDER BY hour) AS silent_until
    FROM hours
    UNION ALL
    SELECT batch_year, batch_month, vendorid, NULL, min(hour) FROM hours GROUP BY 1, 2, 3
),
measured AS (
    SELECT gaps.*, sum(trips)::BIGINT AS other_trips
    FROM gaps JOIN hours USING (batch_year, batch_month)
    WHERE coalesce(hour >= silent_from, true) AND coalesce(hour < silent_until, true)
    GROUP BY ALL
),
shares AS (
    SELECT
        batch_year * 100 + batch_month AS batch,
        vendorid,
        sum(trips) / sum(sum(trips)) OVER (PARTITION BY batch_year, batch_month) AS share
    FROM hours
    GROUP BY batch_year, batch_month, vendorid
),
batches AS (
    SELECT batch_year, batch_month, batch_year * 100 + batch_month AS batch, sum(trips)::BIGINT AS batch_trips
    FROM hours
    GROUP BY 1, 2
),
expectations AS (
    SELECT
        batch_year,
        batch_month,
        vendorid,
        arg_max(share, shares.batch) AS share,
        IF(max(shares.batch) = batches.batch, 0, batch_trips) AS trips_while_absent
    FROM batches JOIN shares ON shares.batch <= batches.batch
    GROUP BY batch_year, batch_month, vendorid, batches.batch, batch_trips
)
SELECT
    batch_year,
    batch_month,
    vendorid,
    silent_from,
    silent_until,
    coalesce(measured.other_trips, trips_while_absent) AS other_trips,
    coalesce(measured.other_trips, trips_while_absent) * share AS expected_trips,
    expected_trips >= 15 AS is_outage
FROM expectations LEFT JOIN measured USING (batch_year, batch_month, vendorid)
QUALIFY row_number() OVER (
    PARTITION BY batch_year, batch_month, vendorid ORDER BY measured.other_trips DESC, silent_from DESC NULLS LAST
) = 1
