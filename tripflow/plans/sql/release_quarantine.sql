-- All columns but ingestion_timestamp.
SELECT * REPLACE ('v1.1' AS data_version)
FROM laid_out
WHERE passenger_count = 0 AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND trip_duration > 0
    AND NOT EXISTS (
        FROM clean
        WHERE clean.source_month = laid_out.source_month
            AND clean.tpep_pickup_datetime = laid_out.tpep_pickup_datetime
            AND clean.PULocationID IS NOT DISTINCT FROM laid_out.PULocationID
            AND clean.DOLocationID IS NOT DISTINCT FROM laid_out.DOLocationID)
QUALIFY row_number() OVER (
    PARTITION BY source_month, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY tpep_dropoff_datetime, total_amount, laid_out) = 1
