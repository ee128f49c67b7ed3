WITH banded AS (
    SELECT *, list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20] IF miles <= trip_distance]) AS band_start
    FROM clean
    WHERE isfinite(trip_distance) AND isfinite(fare_amount))
SELECT RatecodeID, band_start, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY RatecodeID) AS share,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile, avg(trip_duration) AS mean_duration
FROM banded
GROUP BY RatecodeID, band_start
