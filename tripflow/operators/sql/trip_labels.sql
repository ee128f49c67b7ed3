SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, payment_type, RatecodeID, Pickup_Zone,
    Dropoff_Zone
FROM enriched
