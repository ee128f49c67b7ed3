WITH numbered AS (
    SELECT *, edition_no - row_number() OVER (PARTITION BY LocationID, Borough, Zone ORDER BY edition_no) AS run
    FROM edition_zones)
SELECT LocationID, row_number() OVER (PARTITION BY LocationID ORDER BY min(edition_no))::INTEGER AS version_no,
    Borough, Zone, first(edition_date ORDER BY edition_no) AS valid_from,
    last(next_date ORDER BY edition_no) AS valid_to, valid_to IS NULL AS is_current
FROM numbered
GROUP BY LocationID, Borough, Zone, run
