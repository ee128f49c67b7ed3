WITH cells AS (
    SELECT source_month, column_name, text, if(column_name = 'store_and_fwd_flag', NULL, text)::DOUBLE AS number
    FROM (
        SELECT source_month, store_and_fwd_flag,
            (COLUMNS(* EXCLUDE (source_month, store_and_fwd_flag)) + 0)::VARCHAR AS '\0'
        FROM raw_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_month)))))
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT if(number = 0, '0', text)) AS distinct_count,
    count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY ALL
