SELECT
    drill_level,
    if(drill_level = 'total', NULL, borough) AS borough,
    if(drill_level = 'zone', pulocationid, NULL) AS pulocationid,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    sum(fare_amount) AS fares,
    sum(tip_amount) AS tips,
    sum(tolls_amount) AS tolls
FROM (SELECT *, unnest(['zone', 'borough', 'total']) AS drill_level FROM valid_trips)
LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY 1, 2, 3
