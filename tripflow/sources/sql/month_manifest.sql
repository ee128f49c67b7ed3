WITH span AS (
    SELECT unnest(generate_series(
        strptime(min(source_month)::VARCHAR, '%Y%m'), strptime(max(source_month)::VARCHAR, '%Y%m'), INTERVAL 1 MONTH
    )) AS first_day
    FROM raw_trips)
SELECT strftime(first_day, '%Y%m')::INTEGER AS source_month,
    strftime(first_day, 'https://files.example.invalid/trip-data/yellow_tripdata_%Y-%m.parquet') AS url,
    strftime(first_day, '%Y/%m/yellow_tripdata_%Y-%m.parquet') AS file_path
FROM span
