-- All columns but ingestion_timestamp.
SELECT newest_clean.*,
    CASE WHEN clean.source_month IS NULL THEN 'inserted'
        WHEN clean IS DISTINCT FROM newest_clean THEN 'updated' ELSE 'unchanged' END AS last_action
FROM newest_clean
LEFT JOIN clean ON clean.source_month = newest_clean.source_month
    AND clean.tpep_pickup_datetime = newest_clean.tpep_pickup_datetime
    AND clean.PULocationID IS NOT DISTINCT FROM newest_clean.PULocationID
    AND clean.DOLocationID IS NOT DISTINCT FROM newest_clean.DOLocationID
