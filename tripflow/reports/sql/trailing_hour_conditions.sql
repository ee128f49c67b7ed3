WITH ends(zone_id, happened, is_dropoff, speed) AS (
    SELECT PULocationID, tpep_pickup_datetime, false, NULL::DOUBLE FROM clean
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, true, average_speed FROM clean)
SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID,
    count(*) FILTER (NOT is_dropoff) AS recent_pickups, count(*) FILTER (is_dropoff) AS recent_dropoffs,
    avg(speed) FILTER (isfinite(speed)) AS recent_speed
FROM clean
LEFT JOIN ends ON zone_id = PULocationID
    AND happened >= tpep_pickup_datetime - INTERVAL 1 HOUR AND happened < tpep_pickup_datetime
GROUP BY ALL
