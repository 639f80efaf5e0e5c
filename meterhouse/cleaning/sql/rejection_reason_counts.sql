SELECT batch_year, batch_month, rejection_reason, count(*) AS rejected_rows, count(*) / max(batch_rows) AS batch_share
FROM (SELECT *, count(*) OVER (PARTITION BY batch_year, batch_month) AS batch_rows FROM judged_trips)
WHERE rejection_reason != ''
GROUP BY ALL
