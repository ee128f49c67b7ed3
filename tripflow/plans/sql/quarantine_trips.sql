SELECT * FROM quarantined
