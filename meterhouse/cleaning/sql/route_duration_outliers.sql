SELECT
    vendorid,
    tpep_pickup_datetime,
    pulocationid,
    dolocationid,
    duration_seconds,
    median(duration_seconds) OVER (PARTITION BY pulocationid, dolocationid) AS route_median_seconds,
    count(*) OVER (PARTITION BY pulocationid, dolocationid) AS route_trips
FROM timed_trips
QUALIFY route_trips >= 10 AND duration_seconds > 3 * route_median_seconds
