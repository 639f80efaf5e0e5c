WITH months AS (
    SELECT
        date_trunc('month', pickup_date) AS month,
        borough,
        count(*) AS trips,
        coalesce(sum(total_amount), 0) AS revenue
    FROM valid_trips LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE pickup_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT month, borough FROM months
    UNION
    SELECT month + INTERVAL 1 MONTH, borough FROM months WHERE month + INTERVAL 1 MONTH IN (SELECT month FROM months)
),
compared AS (
    SELECT
        grid.*,
        coalesce(this.trips, 0) AS trips,
        coalesce(this.revenue, 0) AS revenue,
        earlier.trips AS old_trips,
        IF(grid.month - INTERVAL 1 MONTH IN (SELECT month FROM months), coalesce(earlier.revenue, 0), NULL)
            AS old_revenue
    FROM grid
    LEFT JOIN months AS this ON this.borough IS NOT DISTINCT FROM grid.borough AND this.month = grid.month
    LEFT JOIN months AS earlier
        ON earlier.borough IS NOT DISTINCT FROM grid.borough AND earlier.month + INTERVAL 1 MONTH = grid.month
)
SELECT
    year(month)::INT AS pickup_year,
    month(month)::INT AS pickup_month,
    borough,
    trips,
    revenue,
    revenue - old_revenue AS revenue_change,
    coalesce((trips - old_trips) * old_revenue / old_trips, revenue_change) AS volume_effect,
    revenue_change - volume_effect AS price_effect
FROM compared
