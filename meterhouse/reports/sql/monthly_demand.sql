WITH totals AS (
    SELECT date_trunc('month', pickup_date) AS first_day, count(*) AS trips, sum(total_amount) AS revenue
    FROM valid_trips
    WHERE pickup_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    year(this.first_day)::INT AS pickup_year,
    month(this.first_day)::INT AS pickup_month,
    this.trips,
    this.revenue,
    earlier.trips AS previous_trips,
    (this.trips - earlier.trips) / earlier.trips AS trip_growth
FROM totals AS this LEFT JOIN totals AS earlier ON earlier.first_day + INTERVAL 1 MONTH = this.first_day
