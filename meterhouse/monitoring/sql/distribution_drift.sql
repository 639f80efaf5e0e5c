WITH binned AS (
    SELECT
        make_date(batch_year, batch_month, 1) AS month,
        unnest([
            'trip_distance', 'trip_duration_minutes', 'fare_amount', 'tip_amount', 'vendorid', 'payment_type',
            'pickup_hour'
        ]) AS column_name,
        unnest(
            list_transform(
                [trip_distance, trip_duration_minutes, fare_amount, tip_amount],
                lambda amount: floor(sign(amount) * ln(1 + abs(amount)) * 2)::BIGINT
            ) || [vendorid, payment_type, pickup_hour]
        ) AS bin
    FROM valid_trips
),
shares AS (
    SELECT month, column_name, bin, count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share
    FROM binned
    GROUP BY 1, 2, 3
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM shares),
paired AS (
    SELECT
        coalesce(shares.month, earlier.month) AS month,
        coalesce(shares.column_name, earlier.column_name) AS column_name,
        greatest(shares.share, 1e-4) AS p,
        greatest(earlier.share, 1e-4) AS q
    FROM shares FULL JOIN earlier
        ON shares.month = earlier.month
        AND shares.column_name = earlier.column_name
        AND shares.bin IS NOT DISTINCT FROM earlier.bin
)
SELECT
    year(month)::INT AS batch_year,
    month(month)::INT AS batch_month,
    column_name,
    sum((p - q) * ln(p / q)) AS stability_index,
    CASE WHEN stability_index >= 0.25 THEN 'major' WHEN stability_index >= 0.1 THEN 'moderate' ELSE 'none' END AS shift
FROM paired
WHERE month IN (SELECT month FROM shares INTERSECT SELECT month FROM earlier)
GROUP BY 1, 2, 3
