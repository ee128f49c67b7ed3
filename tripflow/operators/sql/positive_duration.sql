SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, tpep_dropoff_datetime, trip_duration
FROM laid_out
WHERE trip_duration > 0
