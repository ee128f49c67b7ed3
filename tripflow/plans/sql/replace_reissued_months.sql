SELECT output_name, source_month, pickup_date, issue = 2 AS is_reissued, row_count, gross_amount
FROM issue_partitions SEMI JOIN newest_issues USING (source_month, issue)
