WITH itemised AS (
    SELECT
        *,
        [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee, cbd_congestion_fee
        ] AS charges,
        total_amount - coalesce(list_sum(charges), 0) AS own_gap
    FROM valid_trips
)
SELECT
    batch_year,
    batch_month,
    vendorid,
    CASE
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN abs(own_gap) < 0.005 THEN 'adds_up'
        WHEN abs(own_gap + congestion_surcharge) < 0.005 THEN 'surcharge_not_billed'
        WHEN own_gap > 0 AND list_count(charges) < 9 THEN 'charges_not_itemised'
        ELSE 'unexplained'
    END AS finding,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    round(sum(own_gap), 2) AS gap
FROM itemised
GROUP BY ALL
