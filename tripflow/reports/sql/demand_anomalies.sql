WITH months AS (SELECT DISTINCT strptime(source_month::VARCHAR, '%Y%m') AS first_day FROM raw_trips),
calendar AS (
    SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date FROM months),
locations AS (SELECT DISTINCT PULocationID FROM clean WHERE PULocationID IS NOT NULL),
counts AS (
    SELECT PULocationID, pickup_date, count(source_month) AS trips
    FROM (FROM locations, calendar) LEFT JOIN clean USING (PULocationID, pickup_date)
    GROUP BY ALL)
SELECT *, avg(trips) OVER weekday AS expected_trips, stddev_samp(trips) OVER weekday AS stddev_trips,
    (trips - expected_trips) / nullif(stddev_trips, 0) AS z_score
FROM counts
WINDOW weekday AS (PARTITION BY PULocationID, dayofweek(pickup_date))
QUALIFY abs(z_score) > 3.000001
