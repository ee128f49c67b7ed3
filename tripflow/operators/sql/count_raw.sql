SELECT source_month, count(*) AS row_count FROM raw_trips GROUP BY ALL
