WITH flags(source_month, column_name, was_true, is_true) AS (
    SELECT source_month, 'is_airport_trip', is_airport_trip,
        (PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)) IS TRUE FROM clean
    UNION ALL
    SELECT source_month, 'is_night_trip', is_night_trip, hour(tpep_pickup_datetime) NOT BETWEEN 6 AND 19 FROM clean
    UNION ALL
    SELECT source_month, 'is_weekend_trip', is_weekend_trip, dayname(pickup_date) IN ('Saturday', 'Sunday') FROM clean
    UNION ALL
    SELECT source_month, 'trip_type', trip_type = 'IntraZone', (PULocationID = DOLocationID) IS TRUE FROM clean)
SELECT source_month, column_name, count(*) AS trips, count(*) FILTER (was_true) AS true_before,
    count(*) FILTER (is_true) AS true_after, count(*) FILTER (was_true != is_true) AS changed_trips
FROM flags
GROUP BY ALL
