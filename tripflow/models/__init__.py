"""Models trained on clean trips. Trips are aggregated in one pass, and iterative fitting runs on the aggregates."""
