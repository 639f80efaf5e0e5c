SELECT
    column_name,
    code_value,
    count(*) AS row_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code_value NULLS LAST))::INT AS frequency_rank
FROM (SELECT payment_type::DOUBLE AS payment_type, ratecodeid, vendorid::DOUBLE AS vendorid FROM raw_trips)
    UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (payment_type, ratecodeid, vendorid))
GROUP BY 1, 2
