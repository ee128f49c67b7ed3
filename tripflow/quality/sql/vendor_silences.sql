SELECT VendorID, lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) AS gap_start,
    tpep_pickup_datetime AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM decoded
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
QUALIFY gap_seconds > 6 * 3600
