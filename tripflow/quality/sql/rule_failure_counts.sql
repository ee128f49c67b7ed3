WITH checked AS (
    SELECT source_month, VendorID,
        [passenger_count, fare_amount, total_amount, trip_distance, trip_duration] AS readings
    FROM laid_out),
outcomes AS (
    SELECT source_month, VendorID, unnest(readings) AS reading, len([r FOR r IN readings IF r > 0]) AS passed,
        unnest(['passenger_count', 'fare_amount', 'total_amount', 'trip_distance', 'trip_duration']) AS rule_name
    FROM checked)
SELECT source_month, VendorID, rule_name, count(*) AS checked_rows, count(*) FILTER (reading IS NULL) AS null_rows,
    count(*) FILTER (reading <= 0) AS violating_rows,
    count(*) FILTER ((reading > 0) IS NOT TRUE AND passed = 4) AS sole_failures
FROM outcomes
GROUP BY ALL
