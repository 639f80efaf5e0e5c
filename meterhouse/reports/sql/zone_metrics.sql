SELECT
    locationid AS location_id,
    borough,
    zone_name,
    count(pulocationid) AS pickups,
    (SELECT count(*) FROM valid_trips AS arriving WHERE arriving.dolocationid = locationid) AS dropoffs,
    sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance
FROM zone_lookup LEFT JOIN valid_trips ON pulocationid = locationid
GROUP BY locationid, borough, zone_name
