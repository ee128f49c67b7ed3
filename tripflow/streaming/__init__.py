"""Structured Streaming jobs over raw trips, such as those from ``tripflow.sources.trip_files.stream_raw_trips``.

Trips can arrive months late and some timestamps are years in the future, so no job uses a watermark: it would
drop valid rows. State is kept small in two other ways. Aggregations hold one row per location and
period, regardless of trip volume. Per-trip state is stored in partitioned tables.

Every job returns a writer for ``run_available_now`` or ``start_with_interval``, and is safe to stop at any point.
"""
