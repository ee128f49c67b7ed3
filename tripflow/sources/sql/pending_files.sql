SELECT strftime(first_day, '%Y%m')::INTEGER AS source_month,
    strftime(first_day, '%Y/%m/yellow_tripdata_%Y-%m.parquet') AS file_path
FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(first_day)
WHERE file_path NOT IN (SELECT file_path FROM landed_files)
