WITH pieces AS (
    SELECT hour_start, total_amount, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_seconds,
        date_diff('second', greatest(tpep_pickup_datetime, hour_start),
            least(tpep_dropoff_datetime, hour_start + INTERVAL 1 HOUR)) AS overlap
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) hours(hour_start)
    JOIN clean ON tpep_pickup_datetime < hour_start + INTERVAL 1 HOUR AND tpep_dropoff_datetime > hour_start)
SELECT hour_start, count(*) AS trips, sum(overlap)::BIGINT AS occupied_seconds,
    sum(total_amount * overlap / trip_seconds) FILTER (isfinite(total_amount)) AS revenue
FROM pieces
GROUP BY ALL
