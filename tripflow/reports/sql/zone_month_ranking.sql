WITH counts AS (
    SELECT date_trunc('month', pickup_date) AS first_day, PULocationID, Pickup_Zone, count(*) AS trips
    FROM clean
    WHERE PULocationID IS NOT NULL
    GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY first_day ORDER BY trips DESC)::INTEGER AS zone_rank FROM counts)
SELECT strftime(ranked.first_day, '%Y%m')::INTEGER AS pickup_month, ranked.* EXCLUDE (first_day),
    earlier.zone_rank AS previous_rank, ranked.trips / earlier.trips - 1 AS growth
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.PULocationID = ranked.PULocationID AND earlier.first_day + INTERVAL 1 MONTH = ranked.first_day
