SELECT source_month, Borough,
    row_number() OVER (PARTITION BY source_month, Borough ORDER BY count(*) DESC, PULocationID, DOLocationID)::INTEGER
        AS route_rank,
    PULocationID, DOLocationID, Pickup_Zone, Dropoff_Zone, count(*) AS trips
FROM clean LEFT JOIN zones ON LocationID = PULocationID
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY source_month, Borough, PULocationID, DOLocationID, Pickup_Zone, Dropoff_Zone
QUALIFY route_rank <= 10
