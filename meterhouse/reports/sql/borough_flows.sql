WITH flows AS (
    SELECT
        origin.borough AS pickup_borough,
        destination.borough AS dropoff_borough,
        count(*) AS trips,
        sum(total_amount) AS revenue
    FROM valid_trips
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
SELECT there.*, there.trips - coalesce(back.trips, 0) AS net_trips
FROM flows AS there
LEFT JOIN flows AS back
    ON there.pickup_borough IS NOT DISTINCT FROM back.dropoff_borough
    AND there.dropoff_borough IS NOT DISTINCT FROM back.pickup_borough
