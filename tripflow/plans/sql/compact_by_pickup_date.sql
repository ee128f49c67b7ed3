-- All columns but file_count.
SELECT pickup_date, count(*) AS trips, count(DISTINCT source_month) AS source_months,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount
FROM clean
GROUP BY ALL
