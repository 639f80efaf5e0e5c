WITH copies AS (
    SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
    FROM (
        SELECT *, true AS is_old FROM raw_trips
        UNION ALL
        SELECT * EXCLUDE (issue_no, is_valid), false FROM newest_issues
    )
    GROUP BY ALL
)
SELECT
    batch_year,
    batch_month,
    sum(old_copies)::BIGINT AS old_rows,
    sum(new_copies)::BIGINT AS new_rows,
    CASE
        WHEN new_rows = 0 THEN 'not_reissued'
        WHEN old_rows = 0 THEN 'new'
        WHEN bool_and(old_copies = new_copies) THEN 'unchanged'
        ELSE 'changed'
    END AS change_kind
FROM copies
GROUP BY 1, 2
