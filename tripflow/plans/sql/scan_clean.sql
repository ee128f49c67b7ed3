-- All columns but ingestion_timestamp.
SELECT * EXCLUDE (source_month, pickup_date), pickup_date FROM clean
