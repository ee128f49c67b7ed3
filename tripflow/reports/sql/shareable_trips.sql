WITH partnered AS (
    SELECT a.PULocationID, a.DOLocationID, count(b.source_month) AS partners
    FROM clean a
    LEFT JOIN clean b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
        AND abs(date_diff('second', a.tpep_pickup_datetime, b.tpep_pickup_datetime)) <= 300
        AND a.passenger_count + b.passenger_count <= 4
        AND (a.source_month != b.source_month OR a.tpep_pickup_datetime != b.tpep_pickup_datetime)
    WHERE a.PULocationID IS NOT NULL AND a.DOLocationID IS NOT NULL
    GROUP BY a.source_month, a.tpep_pickup_datetime, a.PULocationID, a.DOLocationID)
SELECT PULocationID, DOLocationID, count(*) AS trips, count(*) FILTER (partners > 0) AS shareable_trips,
    (sum(partners) // 2)::BIGINT AS pair_count
FROM partnered
GROUP BY ALL
