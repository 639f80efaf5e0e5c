SELECT
    pulocationid,
    (row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid))::INT AS destination_rank,
    dolocationid,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share
FROM valid_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY destination_rank <= 3
