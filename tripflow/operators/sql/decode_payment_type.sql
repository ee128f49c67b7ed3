SELECT source_month, payment_type, description
FROM raw_trips
LEFT JOIN (
    VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
        (6, 'Voided trip')
) labels(code, description) ON code = payment_type
