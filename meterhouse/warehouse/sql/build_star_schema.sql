WITH sizes AS (
    SELECT
        count(*) AS trips,
        coalesce(max(pickup_date) - min(pickup_date) + 7, 0) AS days,
        (SELECT count(*) FROM zone_lookup) AS zones
    FROM valid_trips
)
SELECT models.*
FROM sizes, LATERAL (
    VALUES
        ('stg_trips', 'view', 28, trips),
        ('stg_zones', 'view', 4, zones),
        ('int_trip_enriched', 'view', 34, trips),
        ('fact_trips', 'table', 24, trips),
        ('dim_date', 'table', 10, days),
        ('dim_zone', 'table', 4, zones),
        ('dim_payment', 'table', 2, 7),
        ('dim_vendor', 'table', 2, 4)
) AS models (model_name, "materialized", column_count, row_count)
