-- All columns but ingestion_timestamp.
SELECT * FROM clean WHERE pickup_date BETWEEN DATE '2024-07-25' AND DATE '2024-09-05'
