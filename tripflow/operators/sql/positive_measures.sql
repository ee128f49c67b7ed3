SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, passenger_count, fare_amount, total_amount,
    trip_distance
FROM raw_trips
WHERE passenger_count > 0 AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0
