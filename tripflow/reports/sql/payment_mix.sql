SELECT source_month, VendorID, count(*) AS trips,
    count(*) FILTER (payment_type = 'Flex Fare trip') AS flex_fare_trips,
    count(*) FILTER (payment_type = 'Credit card') AS card_trips,
    count(*) FILTER (payment_type = 'Cash') AS cash_trips,
    count(*) FILTER (payment_type = 'No charge') AS no_charge_trips,
    count(*) FILTER (payment_type = 'Dispute') AS dispute_trips,
    count(*) FILTER (payment_type = 'Unknown') AS unknown_trips,
    count(*) FILTER (payment_type = 'Voided trip') AS voided_trips,
    count(*) FILTER (payment_type IS NULL) AS unlabelled_trips,
    card_trips / trips AS card_share
FROM clean
GROUP BY source_month, VendorID
