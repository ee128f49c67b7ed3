SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration FROM laid_out
