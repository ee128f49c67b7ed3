SELECT source_month, count(*) AS row_count FROM clean GROUP BY ALL
