WITH speeds AS (
    SELECT Borough, (dayofweek(pickup_date) + 1)::INTEGER AS day_of_week,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, average_speed,
        median(average_speed) OVER (PARTITION BY Borough) AS usual_speed
    FROM clean LEFT JOIN zones ON LocationID = PULocationID
    WHERE isfinite(average_speed))
SELECT Borough, day_of_week, pickup_hour, count(*) AS trips, median(average_speed) AS median_speed,
    median_speed / nullif(any_value(usual_speed), 0) AS speed_index
FROM speeds
GROUP BY Borough, day_of_week, pickup_hour
