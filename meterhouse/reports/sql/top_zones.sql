SELECT
    zone_role,
    (row_number() OVER (PARTITION BY zone_role ORDER BY count(*) DESC, location_id))::INT AS zone_rank,
    location_id,
    borough,
    zone_name,
    count(*) AS trips
FROM (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role, unnest([pulocationid, dolocationid]) AS location_id
    FROM valid_trips
)
LEFT JOIN zone_lookup ON locationid = location_id
WHERE location_id IS NOT NULL
GROUP BY zone_role, location_id, borough, zone_name
QUALIFY zone_rank <= 10
