SELECT
    pickup_weekday,
    dayname(pickup_date) AS day_name,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    count(DISTINCT pickup_date) AS active_days,
    trips / active_days AS trips_per_day
FROM valid_trips
WHERE pickup_date IS NOT NULL
GROUP BY 1, 2
