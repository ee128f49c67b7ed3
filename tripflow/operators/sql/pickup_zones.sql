SELECT source_month, PULocationID, Pickup_Zone FROM enriched
