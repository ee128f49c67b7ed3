WITH cells AS (
    FROM (
        SELECT source_month, COLUMNS(['VendorID', 'passenger_count', 'RatecodeID', 'store_and_fwd_flag',
            'PULocationID', 'DOLocationID', 'payment_type'])::VARCHAR
        FROM raw_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))),
months AS (
    SELECT source_month AS this_month, count(*) AS this_rows, lag(source_month) OVER by_month AS previous_month,
        lag(count(*)) OVER by_month AS previous_rows
    FROM raw_trips
    GROUP BY source_month
    WINDOW by_month AS (ORDER BY source_month)),
shares AS (
    SELECT this_month, previous_month, column_name,
        count(*) FILTER (source_month = this_month) / this_rows AS this_share,
        count(*) FILTER (source_month = previous_month) / previous_rows AS previous_share
    FROM months JOIN cells ON source_month IN (this_month, previous_month)
    WHERE previous_month IS NOT NULL
    GROUP BY this_month, previous_month, this_rows, previous_rows, column_name, text)
SELECT this_month AS source_month, column_name, previous_month, sum(abs(this_share - previous_share)) / 2 AS drift,
    count(*) FILTER (previous_share = 0) AS new_values, count(*) FILTER (this_share = 0) AS lost_values
FROM shares
GROUP BY ALL
