SELECT * REPLACE (
    nullif(store_and_fwd_flag, '\N') AS store_and_fwd_flag,
    nullif(request_source, '\N') AS request_source
)
FROM valid_trips
