WITH unmapped(source_month, column_name, code) AS (
    SELECT source_month, 'payment_type', payment_type::VARCHAR FROM raw_trips WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT source_month, 'RatecodeID', RatecodeID::VARCHAR FROM raw_trips WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)
    UNION ALL
    SELECT source_month, 'store_and_fwd_flag', store_and_fwd_flag FROM raw_trips
    WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL
    SELECT source_month, 'PULocationID', PULocationID::VARCHAR
    FROM raw_trips ANTI JOIN zones ON LocationID = PULocationID
    UNION ALL
    SELECT source_month, 'DOLocationID', DOLocationID::VARCHAR
    FROM raw_trips ANTI JOIN zones ON LocationID = DOLocationID)
SELECT column_name, code, count(*) AS row_count, min(source_month) AS first_month, max(source_month) AS last_month
FROM unmapped
WHERE code IS NOT NULL
GROUP BY ALL
