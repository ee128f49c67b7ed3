SELECT source_month, VendorID, count(*) AS trips, count(*) FILTER (refund > 0) AS refunded_trips,
    sum(total_amount) AS gross_revenue, sum(refund) AS refunded_amount, sum(total_amount - refund) AS net_revenue
FROM (
    SELECT *, least(total_amount, (
        SELECT coalesce(-sum(DISTINCT reversal.total_amount), 0) FROM decoded reversal
        WHERE reversal.VendorID = trip.VendorID
            AND reversal.tpep_pickup_datetime = trip.tpep_pickup_datetime
            AND reversal.tpep_dropoff_datetime = trip.tpep_dropoff_datetime
            AND reversal.PULocationID = trip.PULocationID AND reversal.DOLocationID = trip.DOLocationID
            AND reversal.total_amount < 0 AND isfinite(reversal.total_amount))) AS refund
    FROM clean trip
    WHERE isfinite(total_amount))
GROUP BY source_month, VendorID
