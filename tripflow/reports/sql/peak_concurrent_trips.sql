WITH steps(moment, step) AS (
    SELECT tpep_pickup_datetime, 1 FROM clean
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM clean
    UNION ALL SELECT DISTINCT pickup_date::TIMESTAMP, 0 FROM clean),
levels AS (SELECT *, sum(step) OVER (ORDER BY moment)::BIGINT AS under_way FROM steps)
SELECT moment::DATE AS pickup_date, count(*) FILTER (step = 1) AS trips, max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
GROUP BY ALL
HAVING trips > 0
