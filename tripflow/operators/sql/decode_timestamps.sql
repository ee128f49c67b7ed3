SELECT source_month, tpep_pickup_datetime AS pickup_micros, tpep_dropoff_datetime AS dropoff_micros,
    make_timestamp(tpep_pickup_datetime // 1000000 * 1000000) AS tpep_pickup_datetime,
    make_timestamp(tpep_dropoff_datetime // 1000000 * 1000000) AS tpep_dropoff_datetime
FROM raw_trips
