SELECT
    CASE grouping(source_month, Borough, Zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month'
        ELSE 'total' END AS rollup_level,
    source_month, Borough, Zone, count(*) AS trips, sum(fare_amount) FILTER (isfinite(fare_amount)) AS fares,
    sum(tip_amount) FILTER (isfinite(tip_amount)) AS tips, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM clean LEFT JOIN zones ON LocationID = PULocationID
GROUP BY ROLLUP (source_month, Borough, Zone)
HAVING count(*) > 0
