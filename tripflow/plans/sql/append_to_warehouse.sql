SELECT source_month, pickup_date, count(*) AS trips FROM clean GROUP BY ALL
