SELECT
    * EXCLUDE (batch_year, batch_month),
    count(*) AS copies,
    count(DISTINCT (batch_year, batch_month)) AS batches,
    min(batch_year * 100 + batch_month) AS first_batch
FROM raw_trips
GROUP BY ALL
HAVING count(*) > 1
