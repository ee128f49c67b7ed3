WITH placed AS (
    SELECT total_amount,
        ceil(100 * row_number() OVER (ORDER BY total_amount) / count(*) OVER ())::INTEGER AS percentile_no
    FROM clean
    WHERE isfinite(total_amount))
SELECT percentile_no, count(*) AS trips, min(total_amount) AS min_amount, max(total_amount) AS max_amount,
    sum(total_amount) AS revenue, sum(revenue) OVER (ORDER BY percentile_no) / sum(revenue) OVER () AS cumulative_share
FROM placed
GROUP BY percentile_no
