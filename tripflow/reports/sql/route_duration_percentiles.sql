SELECT PULocationID, DOLocationID, is_night_trip, count(*) AS trips, quantile_cont(trip_duration, 0.5) AS p50,
    quantile_cont(trip_duration, 0.9) AS p90, quantile_cont(trip_duration, 0.95) AS p95, p95 / p50 AS planning_index
FROM clean
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID, is_night_trip
