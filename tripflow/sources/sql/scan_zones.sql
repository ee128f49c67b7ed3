SELECT * FROM zone_records
