SELECT trip_id, count(*) AS occurrences, count(DISTINCT (batch_year, batch_month)) AS batches
FROM stg_trips
GROUP BY trip_id
HAVING occurrences > 1
