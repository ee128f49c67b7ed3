SELECT store_version, output_name, source_month, pickup_date, row_count, gross_amount
FROM issue_partitions JOIN (
    SELECT 1 AS store_version, source_month, 1 AS issue FROM newest_issues
    UNION ALL SELECT 2, source_month, issue FROM newest_issues
    UNION ALL SELECT 3, source_month, if(source_month IN (202402, 202408), 1, issue) FROM newest_issues
) USING (source_month, issue)
