SELECT ifnull(is_airport_trip::VARCHAR, 'all') AS airport, ifnull(is_night_trip::VARCHAR, 'all') AS night,
    ifnull(is_weekend_trip::VARCHAR, 'all') AS weekend, ifnull(trip_type, 'all') AS trip_type,
    count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips, avg(tip_amount) AS mean_tip,
    sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM clean
WHERE payment_type = 'Credit card' AND isfinite(fare_amount) AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY CUBE (is_airport_trip, is_night_trip, is_weekend_trip, trip_type)
HAVING count(*) > 0
