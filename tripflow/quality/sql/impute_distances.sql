WITH medians AS (
    SELECT PULocationID, DOLocationID, grouping(PULocationID, DOLocationID) AS level, count(*) AS donors,
        list(trip_distance ORDER BY trip_distance)[ceil(count(*) / 2)::BIGINT] AS miles
    FROM clean
    WHERE isfinite(trip_distance)
    GROUP BY ROLLUP (PULocationID, DOLocationID)
    HAVING count(*) > 0)
SELECT source_month, tpep_pickup_datetime, trip.PULocationID, trip.DOLocationID, trip_distance,
    coalesce(route.miles, pickup.miles, overall.miles) AS imputed_distance,
    CASE coalesce(route.level, pickup.level, overall.level) WHEN 0 THEN 'route' WHEN 1 THEN 'pickup'
        WHEN 3 THEN 'overall' END AS basis,
    coalesce(route.donors, pickup.donors, overall.donors) AS donor_trips
FROM raw_trips trip
LEFT JOIN medians route
    ON route.level = 0 AND route.PULocationID = trip.PULocationID AND route.DOLocationID = trip.DOLocationID
LEFT JOIN medians pickup ON pickup.level = 1 AND pickup.PULocationID = trip.PULocationID
LEFT JOIN medians overall ON overall.level = 3
WHERE trip_distance IS NULL OR trip_distance <= 0
