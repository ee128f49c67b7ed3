SELECT source_month, tpep_pickup_datetime, is_night_trip FROM enriched
