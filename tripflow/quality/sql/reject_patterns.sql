WITH patterns AS (
    SELECT list_filter([
            if(grouping(VendorID) = 0, 'VendorID=' || ifnull(VendorID::VARCHAR, 'null'), NULL),
            if(grouping(RatecodeID) = 0, 'RatecodeID=' || ifnull(RatecodeID::VARCHAR, 'null'), NULL),
            if(grouping(payment_type) = 0, 'payment_type=' || ifnull(payment_type::VARCHAR, 'null'), NULL),
            if(grouping(PULocationID) = 0, 'PULocationID=' || ifnull(PULocationID::VARCHAR, 'null'), NULL),
            if(grouping(DOLocationID) = 0, 'DOLocationID=' || ifnull(DOLocationID::VARCHAR, 'null'), NULL)
        ], lambda c: c IS NOT NULL) AS conditions,
        count(*) AS row_count,
        count(*) FILTER (passenger_count <= 0 OR fare_amount <= 0 OR total_amount <= 0 OR trip_distance <= 0)
            AS quarantined_rows
    FROM raw_trips
    GROUP BY CUBE (VendorID, RatecodeID, payment_type, PULocationID, DOLocationID)),
whole AS (SELECT row_count AS all_rows, quarantined_rows AS all_quarantined FROM patterns WHERE len(conditions) = 0)
SELECT array_to_string(conditions, ',') AS pattern, len(conditions)::INTEGER AS condition_count, row_count,
    quarantined_rows, (quarantined_rows / row_count) / (all_quarantined / all_rows) AS lift
FROM patterns, whole
WHERE len(conditions) BETWEEN 1 AND 3 AND 200 * row_count >= all_rows AND quarantined_rows > 0
    AND quarantined_rows * all_rows >= 2 * row_count * all_quarantined
