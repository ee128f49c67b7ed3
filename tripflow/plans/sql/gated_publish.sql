WITH counts AS (
    SELECT source_month, count(*) AS raw_rows,
        (SELECT count(*) FROM clean WHERE clean.source_month = raw_trips.source_month) AS clean_rows
    FROM raw_trips
    GROUP BY source_month)
SELECT *, (raw_rows - clean_rows) / raw_rows AS loss_rate,
    100 * (raw_rows - clean_rows) <= 15 * raw_rows AS is_published, if(is_published, clean_rows, 0) AS published_rows
FROM counts
