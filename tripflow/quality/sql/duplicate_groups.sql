WITH timed AS (
    SELECT *, tpep_pickup_datetime // 1000000 AS pickup, tpep_dropoff_datetime // 1000000 AS dropoff FROM raw_trips)
SELECT source_month, make_timestamp(pickup * 1000000) AS tpep_pickup_datetime, PULocationID, DOLocationID,
    count(*) AS row_count, count(DISTINCT timed) AS distinct_rows, count(DISTINCT VendorID) AS vendor_count,
    max(dropoff) - min(dropoff) AS dropoff_spread_seconds
FROM timed
WHERE passenger_count > 0 AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND dropoff - pickup >= 30
GROUP BY source_month, pickup, PULocationID, DOLocationID
HAVING count(*) > 1
