-- All columns but ingestion_timestamp.
SELECT * EXCLUDE (issue), issue AS load_no, count(*) OVER trip AS copies
FROM clean_issues
WINDOW trip AS (PARTITION BY tpep_pickup_datetime, PULocationID, DOLocationID)
QUALIFY row_number() OVER (trip ORDER BY issue DESC, source_month DESC) = 1
