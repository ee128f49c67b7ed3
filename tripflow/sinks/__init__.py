"""Output sinks: partitioned Parquet tables, the curation ledger and a JDBC warehouse."""
