WITH judged AS (
    SELECT *,
        CASE WHEN passenger_count <= 0 OR fare_amount <= 0 OR total_amount <= 0 OR trip_distance <= 0
                THEN 'quarantined'
            WHEN passenger_count + fare_amount + total_amount + trip_distance IS NULL THEN 'null_measure'
            WHEN (trip_duration > 0) IS NOT TRUE THEN 'bad_duration' END AS rejection
    FROM laid_out)
SELECT source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    passenger_count, fare_amount, total_amount, trip_distance,
    coalesce(rejection, if(row_number() OVER trip = 1, 'clean', 'duplicate')) AS disposition,
    concat_ws(',', if(passenger_count > 0, NULL, 'passenger_count'), if(fare_amount > 0, NULL, 'fare_amount'),
        if(total_amount > 0, NULL, 'total_amount'), if(trip_distance > 0, NULL, 'trip_distance'),
        if(trip_duration > 0, NULL, 'trip_duration')) AS failed_rules
FROM judged
WINDOW trip AS (
    PARTITION BY rejection, source_month, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY tpep_dropoff_datetime, total_amount, judged)
