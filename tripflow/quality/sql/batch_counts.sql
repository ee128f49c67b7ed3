WITH counts AS (
    SELECT month::INTEGER AS source_month,
        (SELECT count(*) FROM raw_trips WHERE raw_trips.source_month = month) AS raw_rows,
        (SELECT count(*) FROM clean WHERE clean.source_month = month) AS clean_rows,
        (SELECT count(*) FROM quarantined WHERE quarantined.source_month = month) AS quarantined_rows
    FROM (FROM range(202401, 202413) UNION SELECT source_month FROM raw_trips) months(month))
SELECT source_month, raw_rows > 0 AS is_present, raw_rows, clean_rows, quarantined_rows,
    raw_rows - clean_rows - quarantined_rows AS dropped_rows
FROM counts
