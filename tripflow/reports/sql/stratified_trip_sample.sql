SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, Borough, trip_distance, trip_duration,
    total_amount, count(*) OVER stratum AS stratum_trips, stratum_trips / ceil(stratum_trips / 100) AS weight
FROM clean LEFT JOIN zones ON LocationID = PULocationID
WINDOW stratum AS (PARTITION BY source_month, Borough)
QUALIFY row_number() OVER (stratum ORDER BY tpep_pickup_datetime, PULocationID, DOLocationID) % 100 = 1
