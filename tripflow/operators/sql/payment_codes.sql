SELECT code::BIGINT AS payment_type, description, count(source_month) AS row_count
FROM (
    VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
        (6, 'Voided trip')
) labels(code, description)
LEFT JOIN raw_trips ON code = payment_type
GROUP BY code, description
