WITH days AS (
    SELECT pickup_date, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
        ifnull(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
    FROM clean
    GROUP BY ALL)
SELECT *,
    (SELECT sum(revenue) / 7 FROM days WHERE today.pickup_date - pickup_date BETWEEN 0 AND 6) AS revenue_avg_7d,
    (SELECT revenue FROM days WHERE today.pickup_date - pickup_date = 7) AS revenue_week_before,
    (SELECT sum(revenue) FROM days
        WHERE pickup_date BETWEEN date_trunc('month', today.pickup_date) AND today.pickup_date)
        AS revenue_month_to_date
FROM days today
