WITH numbered AS (
    SELECT source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        total_amount,
        row_number() OVER (
            PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
            ORDER BY source_month) AS place
    FROM raw_trips
    WHERE isfinite(total_amount))
SELECT reversals.* EXCLUDE (place), charges.source_month IS NOT NULL AS is_matched, charges.source_month AS charge_month
FROM (FROM numbered WHERE total_amount < 0) reversals
LEFT JOIN (SELECT * REPLACE (-total_amount AS total_amount) FROM numbered WHERE total_amount > 0) charges
    USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, place)
