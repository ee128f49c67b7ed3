-- All columns but ingestion_timestamp.
SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, data_version FROM clean
