WITH changes AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM valid_trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT
    instant::DATE AS pickup_date,
    max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS under_way FROM changes)
WHERE step = 1
GROUP BY ALL
