SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, tpep_dropoff_datetime, next_pickup,
    date_diff('second', tpep_dropoff_datetime, next_pickup) AS wait_seconds
FROM clean
ASOF LEFT JOIN (SELECT DISTINCT PULocationID AS zone_id, tpep_pickup_datetime AS next_pickup FROM clean)
    ON zone_id = DOLocationID AND tpep_dropoff_datetime < next_pickup
