SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, tpep_dropoff_datetime, total_amount, VendorID
FROM clean
