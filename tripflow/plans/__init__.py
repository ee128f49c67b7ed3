"""Jobs that modify stored data: extract, curate, load, and maintenance of their outputs."""
