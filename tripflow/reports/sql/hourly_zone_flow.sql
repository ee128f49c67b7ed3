WITH ends(LocationID, hour_start, Zone, is_pickup) AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime), Pickup_Zone, true FROM clean
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), Dropoff_Zone, false FROM clean)
SELECT LocationID, hour_start, Zone,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    sum(net_inflow) OVER (PARTITION BY LocationID, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM ends
WHERE LocationID IS NOT NULL
GROUP BY LocationID, hour_start, Zone
