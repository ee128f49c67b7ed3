SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, PULocationID, DOLocationID, source_month) AS trip_id,
    source_month, tpep_pickup_datetime, strftime(pickup_date, '%Y%m%d')::INTEGER AS date_key,
    dense_rank() OVER (ORDER BY PULocationID, DOLocationID) AS route_id,
    CASE payment_type WHEN 'Flex Fare trip' THEN 0 WHEN 'Credit card' THEN 1 WHEN 'Cash' THEN 2
        WHEN 'No charge' THEN 3 WHEN 'Dispute' THEN 4 WHEN 'Unknown' THEN 5 WHEN 'Voided trip' THEN 6
        ELSE -1 END AS payment_key,
    CASE RatecodeID WHEN 'Standard rate' THEN 1 WHEN 'JFK' THEN 2 WHEN 'Newark' THEN 3
        WHEN 'Nassau or Westchester' THEN 4 WHEN 'Negotiated fare' THEN 5 WHEN 'Group ride' THEN 6
        WHEN 'Null/Unknown' THEN 99 ELSE -1 END AS rate_key,
    passenger_count, trip_distance, trip_duration, total_amount
FROM clean
