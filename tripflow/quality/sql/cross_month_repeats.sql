SELECT source_month, first_month, count(*) AS repeated_trips,
    sum(total_amount) FILTER (isfinite(total_amount)) AS repeated_amount
FROM (
    SELECT source_month, total_amount, (
        SELECT min(other.source_month) FROM clean other
        WHERE other.tpep_pickup_datetime = trip.tpep_pickup_datetime
            AND other.PULocationID IS NOT DISTINCT FROM trip.PULocationID
            AND other.DOLocationID IS NOT DISTINCT FROM trip.DOLocationID) AS first_month
    FROM clean trip)
WHERE first_month < source_month
GROUP BY source_month, first_month
