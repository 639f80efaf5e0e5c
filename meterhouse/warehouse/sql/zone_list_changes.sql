WITH lines AS (
    SELECT regexp_extract(
        line_text,
        '^"? *([+-]?[0-9]+) *"?' || repeat(',("(?:[^"]|"")*"|[^,"]*)', 3) || '$',
        ['id', 'borough', 'zone', 'service_zone']
    ) AS line
    FROM zone_csv_lines
),
unquoted AS (
    SELECT
        try_cast(line.id AS BIGINT) AS locationid,
        list_transform(
            [line.borough, line.zone, line.service_zone],
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM lines
),
edition AS (
    SELECT *, count(*) OVER (PARTITION BY locationid) AS copies
    FROM unquoted
    WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY fields[1] NULLS FIRST, fields[2] NULLS FIRST) = 1
),
compared AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(borough IS DISTINCT FROM fields[1], 'borough', NULL),
            if(zone_name IS DISTINCT FROM fields[2], 'zone', NULL),
            if(service_zone IS DISTINCT FROM fields[3], 'service_zone', NULL)
        ) AS differing,
        CASE
            WHEN copies > 1 THEN 'repeated'
            WHEN zone_lookup.locationid IS NULL THEN 'added'
            WHEN copies IS NULL THEN 'dropped'
            WHEN differing != '' THEN 'changed'
        END AS change_kind
    FROM zone_lookup FULL JOIN edition USING (locationid)
)
SELECT
    locationid AS location_id,
    change_kind,
    if(change_kind = 'changed', differing, NULL) AS changed_fields,
    zone_name AS old_zone,
    fields[2] AS new_zone,
    (SELECT count(*) FROM valid_trips WHERE locationid IN (pulocationid, dolocationid)) AS trips
FROM compared
WHERE change_kind IS NOT NULL
