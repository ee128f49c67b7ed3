-- The records of the CSV editions, and every edition as a lookup with unique ids.
zone_records AS (
    SELECT edition_date,
        TRY_CAST(nullif(regexp_extract(fields[1], '^\s*[+-]?\d+\s*$'), '') AS INTEGER) AS LocationID,
        nullif(fields[2], '') AS Borough,
        nullif(fields[3], '') AS Zone
    FROM (
        SELECT edition_date, [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM (SELECT edition_date, unnest(regexp_extract_all(content, '[^\r\n]+')[2:]) AS record FROM zone_files))
),
editions AS (
    SELECT edition_date, row_number() OVER by_date AS edition_no, lead(edition_date) OVER by_date AS next_date
    FROM (SELECT edition_date FROM zone_files UNION ALL SELECT NULL)
    WINDOW by_date AS (ORDER BY edition_date NULLS FIRST)
),
edition_zones AS (
    SELECT editions.*, LocationID, Borough, Zone
    FROM (FROM zone_records UNION ALL BY NAME FROM zones) records
    JOIN editions ON records.edition_date IS NOT DISTINCT FROM editions.edition_date
    WHERE LocationID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_no, LocationID ORDER BY Borough, Zone) = 1
)
