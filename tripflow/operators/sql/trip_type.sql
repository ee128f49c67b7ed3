SELECT source_month, Pickup_Zone, Dropoff_Zone, trip_type FROM enriched
