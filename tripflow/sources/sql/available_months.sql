SELECT month::INTEGER AS source_month, month IN (SELECT source_month FROM raw_trips) AS is_present
FROM range(202401, 202413) months(month)
