SELECT
    batch_year,
    batch_month,
    * EXCLUDE (batch_year, batch_month, is_old),
    count(*) FILTER (is_old) AS old_copies,
    count(*) FILTER (NOT is_old) AS new_copies
FROM (
    SELECT *, true AS is_old FROM raw_trips SEMI JOIN newest_issues USING (batch_year, batch_month)
    UNION ALL
    SELECT * EXCLUDE (issue_no, is_valid), false FROM newest_issues SEMI JOIN raw_trips USING (batch_year, batch_month)
)
GROUP BY ALL
HAVING old_copies != new_copies
