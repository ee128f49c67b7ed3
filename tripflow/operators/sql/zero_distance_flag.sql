SELECT source_month, trip_distance, is_zero_distance_trip FROM enriched
