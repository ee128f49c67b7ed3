WITH sides AS (
    SELECT *, 'clean' AS side FROM clean
    UNION ALL BY NAME SELECT *, 'quarantine' AS side FROM quarantined
    UNION ALL BY NAME SELECT source_month, VendorID FROM raw_trips),
amounts AS (
    SELECT source_month, VendorID, side,
        unnest(['extra', 'mta_tax', 'tolls_amount', 'improvement_surcharge', 'congestion_surcharge', 'airport_fee'])
            AS charge,
        unnest([extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee]) AS amount
    FROM sides)
SELECT source_month, VendorID, charge,
    count(*) FILTER (side = 'clean' AND amount > 0 AND isfinite(amount)) AS charged_trips,
    ifnull(sum(amount) FILTER (side = 'clean' AND amount > 0 AND isfinite(amount)), 0) AS collected,
    count(*) FILTER (side = 'quarantine' AND amount < 0 AND isfinite(amount)) AS refunded_rows,
    ifnull(sum(-amount) FILTER (side = 'quarantine' AND amount < 0 AND isfinite(amount)), 0) AS refunded
FROM amounts
GROUP BY ALL
