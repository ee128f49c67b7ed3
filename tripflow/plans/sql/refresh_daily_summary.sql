SELECT pickup_date, PULocationID, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM newest_clean
GROUP BY ALL
