SELECT column_name, orphan_value, count(*) AS orphan_rows
FROM (
    SELECT 'vendor_id' AS column_name, vendorid::BIGINT AS orphan_value
    FROM valid_trips
    WHERE vendorid NOT IN (1, 2, 6, 7)
    UNION ALL
    SELECT 'payment_type_id', payment_type FROM valid_trips WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT 'pickup_zone_id', pulocationid FROM valid_trips ANTI JOIN zone_lookup ON pulocationid = locationid
    UNION ALL
    SELECT 'dropoff_zone_id', dolocationid FROM valid_trips ANTI JOIN zone_lookup ON dolocationid = locationid
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
