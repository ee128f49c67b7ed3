SELECT source_month, count(*) AS row_count FROM quarantined GROUP BY ALL
