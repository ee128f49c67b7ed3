WITH summed AS (
    SELECT source_month, VendorID,
        total_amount - (ifnull(fare_amount, 0) + ifnull(extra, 0) + ifnull(mta_tax, 0) + ifnull(tip_amount, 0)
            + ifnull(tolls_amount, 0) + ifnull(improvement_surcharge, 0) + ifnull(congestion_surcharge, 0)
            + ifnull(airport_fee, 0)) AS difference,
        if(isfinite(difference), difference, NULL) AS gap
    FROM raw_trips)
SELECT source_month, VendorID, count(gap) AS checked_rows, count(*) - count(gap) AS unchecked_rows,
    count(*) FILTER (gap > 0.005) AS over_rows, count(*) FILTER (gap < -0.005) AS under_rows,
    ifnull(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM summed
GROUP BY ALL
