SELECT
    stg_trips.*,
    origin.borough AS pickup_borough,
    origin.zone_name AS pickup_zone_name,
    origin.service_zone AS pickup_service_zone,
    destination.borough AS dropoff_borough,
    destination.zone_name AS dropoff_zone_name,
    destination.service_zone AS dropoff_service_zone
FROM stg_trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS destination ON destination.locationid = dropoff_location_id
