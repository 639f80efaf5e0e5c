WITH amounts AS (
    UNPIVOT (SELECT batch_year, batch_month, trip_distance, fare_amount FROM valid_trips)
    ON trip_distance, fare_amount INTO NAME column_name VALUE amount
),
fences AS (
    SELECT
        batch_year,
        batch_month,
        column_name,
        count(*) AS value_count,
        quantile_cont(amount, 0.25) AS q1,
        quantile_cont(amount, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence,
        round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
    FROM amounts
    GROUP BY 1, 2, 3
)
SELECT
    fences.*,
    count(*) FILTER (amount < lower_fence) AS below_fence,
    count(*) FILTER (amount > upper_fence) AS above_fence,
    count(*) FILTER (amount > if(column_name = 'fare_amount', 500, 100)) AS above_threshold
FROM fences JOIN amounts USING (batch_year, batch_month, column_name)
GROUP BY ALL
