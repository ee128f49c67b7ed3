WITH counts AS (
    SELECT source_month, (year(pickup_date) * 100 + month(pickup_date))::INTEGER AS pickup_month,
        date_diff('month', pickup_date, strptime(source_month::VARCHAR, '%Y%m')::DATE)::INTEGER AS months_late,
        count(*) AS row_count, count(DISTINCT pickup_date) AS pickup_days
    FROM enriched
    GROUP BY ALL)
SELECT * EXCLUDE (pickup_days), row_count / sum(row_count) OVER (PARTITION BY source_month) AS share, pickup_days
FROM counts
