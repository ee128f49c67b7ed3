SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM raw_trips UNION ALL SELECT *, true FROM reissued_trips)
WHERE source_month IN (SELECT source_month FROM raw_trips INTERSECT SELECT source_month FROM reissued_trips)
GROUP BY ALL
HAVING old_copies != new_copies
