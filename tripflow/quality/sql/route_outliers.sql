WITH routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips, list(trip_duration ORDER BY trip_duration) AS sorted,
        sorted[ceil(route_trips / 4)::BIGINT] AS q1, sorted[ceil(3 * route_trips / 4)::BIGINT] AS q3
    FROM clean
    GROUP BY PULocationID, DOLocationID)
SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID, trip_duration, route_trips, q1, q3,
    if(trip_duration > q3, 'high', 'low') AS side
FROM clean JOIN routes USING (PULocationID, DOLocationID)
WHERE route_trips >= 8 AND trip_duration NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
