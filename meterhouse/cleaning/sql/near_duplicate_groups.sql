WITH RECURSIVE rides AS MATERIALIZED (
    SELECT
        row_number() OVER () AS ride,
        vendorid,
        pulocationid,
        dolocationid,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff
    FROM valid_trips
),
links AS MATERIALIZED (
    SELECT one.ride, other.ride AS neighbour
    FROM rides AS one JOIN rides AS other USING (vendorid, pulocationid, dolocationid)
    WHERE one.ride != other.ride
        AND abs(epoch_us(one.pickup) - epoch_us(other.pickup)) <= 5000000
        AND abs(epoch_us(one.dropoff) - epoch_us(other.dropoff)) <= 5000000
),
reach AS (
    SELECT ride, neighbour FROM links
    UNION
    SELECT reach.ride, links.neighbour FROM reach JOIN links ON links.ride = reach.neighbour
)
SELECT
    vendorid,
    pulocationid,
    dolocationid,
    min(pickup) AS first_pickup,
    first(dropoff ORDER BY pickup, dropoff) AS first_dropoff,
    max(pickup) AS last_pickup,
    count(*) AS trips
FROM rides JOIN (SELECT ride, min(neighbour) AS lowest FROM reach GROUP BY ride) USING (ride)
GROUP BY lowest, vendorid, pulocationid, dolocationid
