SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, passenger_count
FROM raw_trips
WHERE passenger_count IS NOT NULL
