SELECT source_month, DOLocationID, Dropoff_Zone FROM enriched
