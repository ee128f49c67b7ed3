WITH routes AS (
    SELECT PULocationID, DOLocationID, Pickup_Zone, Dropoff_Zone, count(*) AS trips,
        sum(passenger_count)::BIGINT AS passengers, sum(trip_distance) FILTER (isfinite(trip_distance)) AS miles,
        sum(total_amount) FILTER (isfinite(total_amount)) AS revenue, avg(trip_duration) AS mean_duration
    FROM clean
    GROUP BY ALL)
SELECT routes.*, routes.trips / sum(routes.trips) OVER (PARTITION BY routes.PULocationID) AS origin_share,
    if(routes.PULocationID IS NULL OR routes.DOLocationID IS NULL, NULL, ifnull(back.trips, 0)) AS reverse_trips
FROM routes
LEFT JOIN routes back ON back.PULocationID = routes.DOLocationID AND back.DOLocationID = routes.PULocationID
