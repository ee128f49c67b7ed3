SELECT * EXCLUDE (issue) FROM issue_partitions
WHERE issue = 1 AND source_month = (SELECT max(source_month) FROM raw_trips)
