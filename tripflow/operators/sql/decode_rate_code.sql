SELECT source_month, RatecodeID, description
FROM raw_trips
LEFT JOIN (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'),
        (6, 'Group ride'), (99, 'Null/Unknown')
) labels(code, description) ON code = RatecodeID
