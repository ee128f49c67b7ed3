"""Graph analyses of the traffic between locations.

Trips are aggregated to one row per route in a single pass. Iterative algorithms then run on those rows
as joins and aggregations, materializing intermediate state in the shared checkpoint directory.
"""
