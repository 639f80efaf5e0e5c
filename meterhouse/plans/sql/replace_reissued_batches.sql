WITH original AS (
    SELECT
        batch_year,
        batch_month,
        count(*) FILTER (rejection_reason = '') AS trips,
        sum(total_amount) FILTER (rejection_reason = '') AS revenue
    FROM judged_trips
    GROUP BY ALL
),
reissue AS (
    SELECT
        batch_year,
        batch_month,
        issue_no,
        count(*) FILTER (is_valid) AS trips,
        sum(total_amount) FILTER (is_valid) AS revenue
    FROM newest_issues
    GROUP BY ALL
)
SELECT
    batch_year,
    batch_month,
    issue_no,
    coalesce(original.trips, 0) AS rows_before,
    coalesce(reissue.trips, original.trips) AS rows_after,
    if(issue_no IS NULL, original.revenue, reissue.revenue) AS revenue
FROM original FULL JOIN reissue USING (batch_year, batch_month)
