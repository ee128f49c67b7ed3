WITH folder AS (SELECT * EXCLUDE (source_month) FROM newest_clean),
warehouse AS (SELECT * EXCLUDE (source_month) FROM clean),
tagged AS (
    SELECT pickup_date, 'folder' AS tag FROM folder
    UNION ALL SELECT pickup_date, 'warehouse' FROM warehouse
    UNION ALL SELECT pickup_date, 'missing' FROM (FROM folder EXCEPT ALL FROM warehouse)
    UNION ALL SELECT pickup_date, 'surplus' FROM (FROM warehouse EXCEPT ALL FROM folder))
SELECT pickup_date, count(*) FILTER (tag = 'folder') AS folder_rows,
    count(*) FILTER (tag = 'warehouse') AS warehouse_rows,
    count(*) FILTER (tag = 'missing') AS missing_rows, count(*) FILTER (tag = 'surplus') AS surplus_rows,
    missing_rows + surplus_rows = 0 AS in_sync
FROM tagged
GROUP BY pickup_date
