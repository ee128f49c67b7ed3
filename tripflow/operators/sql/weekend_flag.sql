SELECT source_month, tpep_pickup_datetime, is_weekend_trip FROM enriched
