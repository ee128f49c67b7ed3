SELECT source_month, PULocationID, DOLocationID, is_airport_trip FROM enriched
