-- Curation as common table expressions. Issue 1 is raw_trips and issue 2 is reissued_trips.
decoded_issues AS NOT MATERIALIZED (
    SELECT * REPLACE (
        make_timestamp(tpep_pickup_datetime - tpep_pickup_datetime % 1000000) AS tpep_pickup_datetime,
        make_timestamp(tpep_dropoff_datetime - tpep_dropoff_datetime % 1000000) AS tpep_dropoff_datetime)
    FROM (SELECT 1 AS issue, * FROM raw_trips UNION ALL SELECT 2, * FROM reissued_trips)
),
enriched_issues AS NOT MATERIALIZED (
    SELECT issue, source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            WHEN 99 THEN 'Null/Unknown' END AS RatecodeID,
        store_and_fwd_flag, PULocationID, DOLocationID, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
        CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS store_and_fwd_flag_bool,
        CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            END AS payment_type,
        origin.Zone AS Pickup_Zone,
        destination.Zone AS Dropoff_Zone,
        if(origin.Zone = destination.Zone, 'IntraZone', 'InterZone') AS trip_type,
        (PULocationID IN (1, 132, 138, 140) OR DOLocationID IN (1, 132, 138, 140)) IS TRUE AS is_airport_trip,
        (hour(tpep_pickup_datetime) NOT BETWEEN 7 AND 19) IS TRUE AS is_night_trip,
        (dayname(tpep_pickup_datetime) IN ('Friday', 'Saturday')) IS TRUE AS is_weekend_trip,
        tpep_pickup_datetime::DATE AS pickup_date,
        (trip_distance = 0) IS TRUE AS is_zero_distance_trip
    FROM decoded_issues
    LEFT JOIN zones origin ON origin.LocationID = PULocationID
    LEFT JOIN zones destination ON destination.LocationID = DOLocationID
),
-- Every row laid out as a clean trip. Speed goes through text so that 2.175 gives 2.18.
laid_out_issues AS NOT MATERIALIZED (
    SELECT issue, source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date,
        PULocationID, Pickup_Zone, DOLocationID, Dropoff_Zone, trip_type, passenger_count, trip_distance,
        is_zero_distance_trip, trip_duration,
        coalesce(round(TRY_CAST(speed::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, speed) AS average_speed,
        is_airport_trip, is_night_trip, is_weekend_trip, store_and_fwd_flag_bool, fare_amount, tip_amount,
        total_amount, payment_type, RatecodeID, extra, mta_tax, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee AS Airport_fee, 'v1.0' AS data_version
    FROM (
        SELECT *,
            round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60) AS trip_duration,
            trip_distance / (nullif(trip_duration, 0) / 60) AS speed
        FROM enriched_issues)
),
clean_issues AS NOT MATERIALIZED (
    SELECT * FROM laid_out_issues
    WHERE passenger_count > 0 AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND trip_duration > 0
    QUALIFY row_number() OVER (
        PARTITION BY issue, source_month, tpep_pickup_datetime, PULocationID, DOLocationID
        ORDER BY tpep_dropoff_datetime, total_amount, laid_out_issues) = 1
),
quarantined_issues AS NOT MATERIALIZED (
    SELECT * FROM enriched_issues
    WHERE passenger_count <= 0 OR fare_amount <= 0 OR total_amount <= 0 OR trip_distance <= 0
),
newest_issues AS (SELECT source_month, max(issue) AS issue FROM decoded_issues GROUP BY ALL),
decoded AS (SELECT * EXCLUDE (issue) FROM decoded_issues WHERE issue = 1),
enriched AS (SELECT * EXCLUDE (issue) FROM enriched_issues WHERE issue = 1),
laid_out AS (SELECT * EXCLUDE (issue) FROM laid_out_issues WHERE issue = 1),
clean AS (SELECT * EXCLUDE (issue) FROM clean_issues WHERE issue = 1),
quarantined AS (SELECT * EXCLUDE (issue) FROM quarantined_issues WHERE issue = 1),
newest_clean AS (SELECT * EXCLUDE (issue) FROM clean_issues SEMI JOIN newest_issues USING (source_month, issue)),
issue_partitions AS (
    SELECT issue, source_month, output_name, pickup_date, count(*) AS row_count,
        sum(abs(total_amount)) FILTER (isfinite(total_amount)) AS gross_amount
    FROM (
        SELECT issue, source_month, 'clean' AS output_name, pickup_date, total_amount FROM clean_issues
        UNION ALL
        SELECT issue, source_month, 'quarantine', pickup_date, total_amount FROM quarantined_issues)
    GROUP BY ALL
)
