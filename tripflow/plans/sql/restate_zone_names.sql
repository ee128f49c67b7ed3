WITH dated AS (
    SELECT *, 1 + (SELECT count(*) FROM zone_files WHERE edition_date <= pickup_date) AS edition_no FROM clean)
SELECT source_month, tpep_pickup_datetime, PULocationID, DOLocationID,
    origin.Zone AS Pickup_Zone, destination.Zone AS Dropoff_Zone,
    if(origin.Zone = destination.Zone, 'IntraZone', 'InterZone') AS trip_type,
    dated.Pickup_Zone AS old_pickup_zone, dated.Dropoff_Zone AS old_dropoff_zone, dated.trip_type AS old_trip_type
FROM dated
LEFT JOIN edition_zones origin ON origin.edition_no = dated.edition_no AND origin.LocationID = PULocationID
LEFT JOIN edition_zones destination
    ON destination.edition_no = dated.edition_no AND destination.LocationID = DOLocationID
WHERE origin.Zone IS DISTINCT FROM dated.Pickup_Zone OR destination.Zone IS DISTINCT FROM dated.Dropoff_Zone
