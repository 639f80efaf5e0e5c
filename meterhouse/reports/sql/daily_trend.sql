WITH calendar AS (
    SELECT unnest(range(min(pickup_date), max(pickup_date) + 1, INTERVAL 1 DAY))::DATE AS pickup_date FROM valid_trips
),
totals AS (
    SELECT pickup_date, count(batch_year) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN valid_trips USING (pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d,
    trips - lag(trips, 7) OVER (ORDER BY pickup_date) AS change_vs_week_before,
    sum(revenue) OVER (PARTITION BY last_day(pickup_date) ORDER BY pickup_date) AS revenue_month_to_date
FROM totals
