WITH batches AS (
    SELECT batch_year, batch_month, list(vendorid) FILTER (rejection_reason = '') AS used FROM judged_trips GROUP BY ALL
),
vendors AS (
    -- The documented vendor codes and their names.
    SELECT
        *,
        unnest([1, 2, 6, 7]) AS vendor_id,
        unnest(['Creative Mobile Technologies, LLC', 'Curb Mobility, LLC', 'Myle Technologies Inc', 'Helix'])
            AS vendor_name
    FROM batches
),
counted AS (SELECT *, coalesce(len([code FOR code IN used IF code = vendor_id]), 0) AS trips FROM vendors)
SELECT * EXCLUDE (used), trips / len(used) AS trip_share FROM counted
