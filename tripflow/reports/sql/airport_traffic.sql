WITH ends AS (
    SELECT *, PULocationID AS LocationID, 'from' AS direction, Pickup_Zone AS Zone FROM clean
    UNION ALL
    SELECT *, DOLocationID, 'to', Dropoff_Zone FROM clean)
SELECT LocationID, direction, pickup_date, Zone, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare, avg(trip_duration) AS mean_duration,
    sum(Airport_fee) FILTER (isfinite(Airport_fee)) AS airport_fees
FROM ends
WHERE LocationID IN (1, 132, 138, 140)
GROUP BY ALL
