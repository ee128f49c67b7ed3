"""Join helpers used throughout the library.

A join side gets a broadcast hint only if its size is fixed or ``broadcast_if_small`` has measured it. Otherwise
Spark broadcasts it when its file size or measured shuffle size is below ``spark.sql.autoBroadcastJoinThreshold``.
Above either limit, both sides are shuffled and adaptive query execution (AQE) splits skewed partitions.
"""

import time
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import DESTINATION, ORIGIN

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# A lookup table may grow during a long-running stream, so cached size estimates must expire.
_SIZE_CACHE_TTL_SECONDS = 60


@lru_cache(maxsize=8)
def _estimate_size_bytes(rows: DataFrame, _period: float) -> int:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows.agg(F.sum(F.octet_length(row_json))).first()[0] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a lookup table, and mark it for broadcasting if it is within ``MAX_BROADCAST_BYTES``.

    Spark cannot estimate a table that comes from a database or from Python. It would shuffle all
    trips by their most skewed key before it found out that this was needless.
    """
    size_bytes = _estimate_size_bytes(rows, time.monotonic() // _SIZE_CACHE_TTL_SECONDS)
    return F.broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) equi-join, keeping one copy of the join keys."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def look_up_zone(
    rows: DataFrame, zones: DataFrame, location_column: str, **attributes: str
) -> DataFrame:
    """Add zone attributes for a location column, given as ``new_name="zone column"``. Unmatched rows get nulls."""
    zone_lookup = broadcast_if_small(zones).selectExpr(
        "LocationID AS _zone_id",
        *(f"`{source}` AS `{name}`" for name, source in attributes.items()),
    )
    return rows.join(
        zone_lookup, F.expr(f"`{location_column}` = _zone_id"), "left"
    ).drop("_zone_id")


def with_zone_names(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``Pickup_Zone`` and ``Dropoff_Zone``."""
    with_pickup_zone = look_up_zone(rows, zones, ORIGIN, Pickup_Zone="Zone")
    return look_up_zone(with_pickup_zone, zones, DESTINATION, Dropoff_Zone="Zone")


def with_pickup_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``Borough`` of the pickup location."""
    return look_up_zone(rows, zones, ORIGIN, Borough="Borough")
