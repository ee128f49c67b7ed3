SELECT source_month, tpep_pickup_datetime, pickup_date FROM enriched
