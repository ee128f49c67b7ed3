WITH RECURSIVE routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS trips FROM clean WHERE PULocationID != DOLocationID GROUP BY ALL),
links AS (
    SELECT PULocationID AS LocationID, first(DOLocationID ORDER BY trips DESC, DOLocationID) AS top_destination
    FROM routes
    GROUP BY ALL),
neighbours(here, there) AS (FROM links UNION SELECT top_destination, LocationID FROM links),
connected(LocationID, member) AS (
    SELECT id, id FROM (SELECT unnest([PULocationID, DOLocationID]) AS id FROM routes)
    UNION
    SELECT LocationID, there FROM connected JOIN neighbours ON here = member)
SELECT LocationID, top_destination, min(member) AS catchment_id, count(*) AS catchment_size
FROM connected LEFT JOIN links USING (LocationID)
GROUP BY ALL
