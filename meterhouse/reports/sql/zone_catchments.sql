WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM valid_trips
    WHERE pulocationid != dolocationid
    GROUP BY ALL
),
zones AS (
    SELECT location_id, first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination
    FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS location_id FROM flows)
    LEFT JOIN flows ON pulocationid = location_id
    GROUP BY ALL
),
links AS (
    SELECT unnest([location_id, main_destination]) AS one, unnest([main_destination, location_id]) AS other
    FROM zones
    WHERE main_destination IS NOT NULL
),
reach AS (
    SELECT location_id, location_id AS reached FROM zones
    UNION
    SELECT location_id, other FROM reach JOIN links ON one = reached
)
SELECT location_id, main_destination, min(reached) AS catchment_id, count(*) AS catchment_zones
FROM zones JOIN reach USING (location_id)
GROUP BY ALL
