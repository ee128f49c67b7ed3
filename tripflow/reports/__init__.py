"""Reports on clean trips. Each takes the trips as a DataFrame, so it also runs on a stored clean table."""
