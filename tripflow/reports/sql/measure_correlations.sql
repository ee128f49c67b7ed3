WITH counted AS (
    SELECT row_number() OVER () AS trip,
        [passenger_count, trip_distance, trip_duration, fare_amount, tip_amount] AS readings
    FROM clean
    WHERE isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(tip_amount)),
measures(place, measure) AS (
    VALUES (1, 'passenger_count'), (2, 'trip_distance'), (3, 'trip_duration'), (4, 'fare_amount'), (5, 'tip_amount')),
ranked AS MATERIALIZED (
    SELECT trip, place, readings[place] AS reading,
        rank() OVER (PARTITION BY place ORDER BY reading)
            + (count(*) OVER (PARTITION BY place, reading) - 1) / 2 AS mean_rank
    FROM counted, measures),
pairs AS (
    SELECT x.place AS place_a, y.place AS place_b, count(*) AS trips,
        min(x.reading) < max(x.reading) AND min(y.reading) < max(y.reading) AS varies,
        corr(x.reading, y.reading) AS pearson, corr(x.mean_rank, y.mean_rank) AS spearman
    FROM ranked x JOIN ranked y USING (trip)
    GROUP BY ALL)
SELECT a.measure AS measure_a, b.measure AS measure_b, ifnull(trips, 0) AS trips,
    if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman
FROM measures a
JOIN measures b ON a.place < b.place
LEFT JOIN pairs ON place_a = a.place AND place_b = b.place
