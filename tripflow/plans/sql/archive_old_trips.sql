SELECT source_month, output_name,
    coalesce(sum(row_count) FILTER (is_kept), 0)::BIGINT AS kept_rows,
    coalesce(sum(row_count) FILTER (NOT is_kept), 0)::BIGINT AS archived_rows,
    sum(gross_amount) FILTER (is_kept) AS kept_amount, sum(gross_amount) FILTER (NOT is_kept) AS archived_amount,
    min(pickup_date) FILTER (is_kept) AS first_kept_date
FROM (SELECT DISTINCT source_month, unnest(['clean', 'quarantine']) AS output_name FROM raw_trips)
LEFT JOIN (SELECT *, (pickup_date < DATE '2024-06-15') IS NOT TRUE AS is_kept FROM issue_partitions WHERE issue = 1)
    USING (source_month, output_name)
GROUP BY ALL
