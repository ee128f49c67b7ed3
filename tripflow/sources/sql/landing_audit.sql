WITH expected AS (
    SELECT strftime(first_day, '%Y%m')::INTEGER AS source_month,
        strftime(first_day, '%Y/%m/yellow_tripdata_%Y-%m.parquet') AS file_path
    FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(first_day))
SELECT file_path, source_month,
    CASE WHEN content IS NULL THEN 'missing' WHEN source_month IS NULL THEN 'stray'
        WHEN octet_length(content) = 0 THEN 'empty' ELSE 'present' END AS file_state,
    octet_length(content) AS file_bytes, make_timestamp(epoch_us(modified_at)) AS modified_at
FROM expected FULL JOIN landed_files USING (file_path)
