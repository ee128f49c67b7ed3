"""Chain trips, which have no vehicle ID, into tours that a single vehicle could have driven.

Each location is modeled as a FIFO queue: vehicles enter at dropoff, and each pickup takes the longest-waiting
vehicle that has not expired. The number of vehicles dequeued after the nth pickup depends on all earlier pickups.
After subtracting n, however, each pickup only clamps that number to a range, and clamps compose into a single
clamp. This allows a parallel prefix scan: a location's pickups are split into blocks, each block is reduced to
one clamp, and only the per-block clamps are scanned in order. No task has to process an entire location.

A tour's legs are close in time, so they are first chained into segments (the ``stretch`` column) within each
period of consecutive trips. Only the links between segments are resolved across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.positions import add_row_numbers
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DESTINATION, DROPOFF, MONTH, ORIGIN, PICKUP, ROUTE, TRIP_KEY
from tripflow.scratch import materialize
from tripflow.session import overridden
from tripflow.sources.file_tasks import send_with_tasks

send_with_tasks(__name__)

# Queue event types, in processing order for events within the same second.
_ARRIVAL, _EXPIRY, _PICKUP = range(3)
_COUNT_COLUMNS = ("arrived", "expired", "asked")

_BLOCKS_PER_PERIOD = 5

# Intermediate results are mostly ascending integers, which Parquet v2 delta-encodes.
_STEP_SETTINGS = {
    "parquet.writer.version": "v2",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _build_event_blocks(
    trips: DataFrame, max_wait_seconds: int, block_rows: int
) -> DataFrame:
    """Return one row per block of a location's events, with the ordered ``kinds``, their counts and the trip IDs."""
    pickup = F.unix_seconds(PICKUP)
    dropoff = F.unix_seconds(DROPOFF)
    events = explode_variants(
        trips,
        ["trip"],
        [
            {"place": DESTINATION, "second": dropoff, "kind": F.lit(_ARRIVAL)},
            {
                "place": DESTINATION,
                "second": dropoff + max_wait_seconds + 1,
                "kind": F.lit(_EXPIRY),
            },
            {"place": ORIGIN, "second": pickup, "kind": F.lit(_PICKUP)},
        ],
    ).dropna()

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trip_ids, locations, seconds, event_types, row_ids = (
                column.to_numpy() for column in batch.columns
            )
            boundaries = {
                *range(0, len(batch), block_rows),
                *(np.flatnonzero(np.diff(locations)) + 1),
                len(batch),
            }
            for start, end in pairwise(sorted(boundaries)):
                block_event_types = event_types[start:end].astype(np.int8)
                counts = np.bincount(block_event_types, minlength=len(_COUNT_COLUMNS))
                block = {
                    "place": locations[start].item(),
                    "block": row_ids[start],
                    **dict(zip(_COUNT_COLUMNS, counts, strict=True)),
                    "kinds": block_event_types.tobytes(),
                    "pickups": trip_ids[start:end][block_event_types == _PICKUP],
                    "cars": trip_ids[start:end][block_event_types == _ARRIVAL],
                }
                yield pa.record_batch({name: [value] for name, value in block.items()})

    sort_columns = ("place", "second", "kind", "trip")
    sorted_events = events.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("place", "block", *_COUNT_COLUMNS)
    )
    return sorted_events.withColumn(
        "serial", F.monotonically_increasing_id()
    ).mapInArrow(
        pack_blocks,
        f"{bigint_fields}, kinds binary, pickups array<bigint>, cars array<bigint>",
    )


def _cumulative_clamp_bounds(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the lower and upper bounds of the composed clamp for each prefix of a sequence of clamps."""
    bounds = np.stack([np.minimum(low, high), high])
    stride = 1
    while stride < len(low):
        bounds[:, stride:] = bounds[:, :-stride].clip(*bounds[:, stride:])
        stride *= 2
    return bounds


def _compute_queue_state(
    blocks: pa.RecordBatch, row_index: int
) -> tuple[np.ndarray, ...]:
    """Return the queue state at each pickup in a block.

    The state is the location's running arrival, expiry and pickup counts, plus the block's cumulative clamp bounds.
    """
    event_types = np.frombuffer(blocks["kinds"][row_index].as_py(), np.int8)
    arrivals, expiries, pickups = (
        blocks[name][row_index].as_py()
        + np.cumsum(event_types == event_type)[event_types == _PICKUP]
        for event_type, name in enumerate(_COUNT_COLUMNS)
    )
    return (
        arrivals,
        expiries,
        pickups,
        *_cumulative_clamp_bounds(expiries + 1 - pickups, arrivals - pickups),
    )


def _compute_block_start_values(blocks: DataFrame) -> DataFrame:
    """Compute the starting ``value`` of each ``block`` by applying its location's preceding clamps to zero."""

    def reduce_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = np.zeros((2, len(batch)), np.int64)
            for row_index in range(len(batch)):
                low[row_index], high[row_index] = (
                    bound[-1] for bound in _compute_queue_state(batch, row_index)[-2:]
                )
            yield pa.record_batch(
                {
                    "place": batch["place"],
                    "block": batch["block"],
                    "low": low,
                    "high": high,
                }
            )

    def scan_clamps(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        values = np.clip(
            0,
            *_cumulative_clamp_bounds(
                table["low"].to_numpy(), table["high"].to_numpy()
            ),
        )
        return pa.table({"block": table["block"], "value": np.append(0, values[:-1])})

    clamps = blocks.drop("pickups").mapInArrow(
        reduce_blocks, "place bigint, block bigint, low bigint, high bigint"
    )
    return clamps.groupBy("place").applyInArrow(
        scan_clamps, "block bigint, value bigint"
    )


def _link_trips(trips: DataFrame, max_wait_seconds: int, block_rows: int) -> DataFrame:
    """Match each ``trip`` to its predecessor (``earlier``), omitting trips that have none."""

    def assign_vehicles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (location, start_value) in enumerate(
                zip(batch["place"], batch["value"].to_numpy(), strict=True)
            ):
                arrivals, expiries, pickups, low, high = _compute_queue_state(
                    batch, row_index
                )
                vehicle_numbers = np.maximum(
                    np.append(start_value, np.clip(start_value, low, high)[:-1])
                    + pickups,
                    expiries + 1,
                )
                columns = {
                    "place": pa.repeat(location, len(vehicle_numbers)),
                    "car": vehicle_numbers,
                    "trip": batch["pickups"][row_index].values,
                }
                yield pa.record_batch(columns).filter(vehicle_numbers <= arrivals)

    blocks = materialize(_build_event_blocks(trips, max_wait_seconds, block_rows))
    # This window processes only one row per block.
    running_window = Window.partitionBy("place").orderBy("block")
    offsets = blocks.select(
        "block",
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
    offsets = materialize(offsets)
    pickup_blocks = (
        blocks.where("asked > 0")
        .select("place", "block", "kinds", "pickups")
        .join(offsets, "block")
    )
    initialized_blocks = pickup_blocks.join(
        materialize(_compute_block_start_values(pickup_blocks)), "block"
    )
    assignments = initialized_blocks.mapInArrow(
        assign_vehicles, "place bigint, car bigint, trip bigint"
    )
    queued_vehicles = (
        blocks.select("place", "block", "cars")
        .join(offsets, "block")
        .selectExpr("place", "arrived", "posexplode(cars) AS (ahead, earlier)")
        .selectExpr("place", "arrived + ahead + 1 AS car", "earlier")
    )
    # Force a sort-merge join: Spark estimates each block as one small row and could wrongly choose a broadcast.
    return assignments.join(queued_vehicles.hint("merge"), ["car", "place"]).select(
        "trip", "earlier"
    )


def _build_tour_segments(
    trips: DataFrame, links: DataFrame, period_rows: int
) -> DataFrame:
    """Return each trip with its segment's last trip (``stretch``), remaining legs (``to_go``) and ``idle_seconds``.

    A segment's first trip has its own ID in ``opener``, its predecessor (if any) in ``earlier``, and null
    ``idle_seconds``. Its last trip has ``since``, the epoch second at which the vehicle becomes available.
    """

    def build_period_segments(
        period_trips: pa.Table, period_links: pa.Table
    ) -> pa.Table:
        period_trips = period_trips.sort_by("trip")
        trip_ids, start, end = (
            period_trips[name].to_numpy() for name in ("trip", "start", "end")
        )
        row_idx = np.arange(len(trip_ids))
        predecessor_ids = np.zeros_like(trip_ids)
        predecessor_ids[period_links["trip"].to_numpy() - trip_ids[0]] = period_links[
            "earlier"
        ].to_numpy()
        continues_segment = predecessor_ids >= trip_ids[0]
        prev_idx = np.where(continues_segment, predecessor_ids - trip_ids[0], row_idx)
        last_idx = row_idx.copy()
        last_idx[prev_idx[continues_segment]] = row_idx[continues_segment]
        remaining_legs = (last_idx != row_idx).astype(np.int64)
        for _ in range(len(trip_ids).bit_length()):
            remaining_legs = remaining_legs + remaining_legs[last_idx]
            last_idx = last_idx[last_idx]
        return pa.table(
            {
                **{name: period_trips[name] for name in TRIP_KEY},
                "stretch": trip_ids[last_idx],
                "to_go": remaining_legs,
                "idle_seconds": pa.array(
                    start - end[prev_idx], mask=~continues_segment
                ),
                "opener": pa.array(trip_ids, mask=continues_segment),
                "earlier": pa.array(
                    predecessor_ids, mask=continues_segment | (predecessor_ids == 0)
                ),
                "since": pa.array(end, mask=remaining_legs > 0),
            }
        )

    period_expr = f"trip div {period_rows:d} AS period"
    time_exprs = (f"unix_seconds({PICKUP}) AS start", f"unix_seconds({DROPOFF}) AS end")
    segment_fields = ", ".join(
        f"{name} bigint"
        for name in ("stretch", "to_go", "idle_seconds", "opener", "earlier", "since")
    )
    return (
        trips.selectExpr(*TRIP_KEY, "trip", *time_exprs, period_expr)
        .groupBy("period")
        .cogroup(links.selectExpr("*", period_expr).groupBy("period"))
        .applyInArrow(
            build_period_segments,
            f"{trips.select(*TRIP_KEY).schema.toNullable().toDDL()}, {segment_fields}",
        )
    )


def _find_root_trips(links: DataFrame) -> DataFrame:
    """Return each linked ``trip`` with the root of its chain (``earlier``) and the number of ``legs`` between them.

    Uses pointer jumping: each iteration doubles the lookback distance, and trips that reach their root drop out.
    """
    unresolved = materialize(
        links.selectExpr("trip", "earlier", "legs", "false AS is_first")
    )
    resolved_parts = []
    ancestors = unresolved
    while not resolved_parts or not unresolved.isEmpty():
        next_hops = ancestors.toDF(
            "earlier", "next_earlier", "next_legs", "next_is_first"
        )
        ancestors = materialize(
            unresolved.join(next_hops.hint("merge"), "earlier", "left").selectExpr(
                "trip",
                "coalesce(next_earlier, earlier) AS earlier",
                "legs + coalesce(next_legs, 0) AS legs",
                "coalesce(next_is_first, true) AS is_first",
            )
        )
        unresolved = ancestors.where("NOT is_first")
        resolved_parts.append(ancestors.where("is_first"))
        ancestors = reduce(DataFrame.union, resolved_parts, unresolved)
    return ancestors.drop("is_first")


def _assign_tours(legs: DataFrame) -> DataFrame:
    """Return each segment's ``tour_id``, ``last_leg`` number and the preceding segment's end time (``free``)."""
    segments = legs.where("opener IS NOT NULL").selectExpr(
        "stretch", "opener", "earlier", "to_go + 1 AS legs"
    )
    root_segments = add_row_numbers(
        segments.where("earlier IS NULL").drop("earlier"), ["opener"]
    )
    root_segments = root_segments.selectExpr(
        "stretch", "position AS tour_id", "legs AS last_leg"
    )
    links = segments.where("earlier IS NOT NULL").selectExpr(
        "stretch AS trip", "earlier", "legs"
    )
    end_times = legs.where("since IS NOT NULL").selectExpr(
        "stretch AS earlier", "since AS free"
    )
    linked_segments = (
        _find_root_trips(links)
        .join(
            root_segments.withColumnRenamed("stretch", "earlier").hint("merge"),
            "earlier",
        )
        .join(
            links.join(end_times.hint("merge"), "earlier").select("trip", "free"),
            "trip",
        )
        .selectExpr("trip AS stretch", "tour_id", "last_leg + legs AS last_leg", "free")
    )
    return root_segments.unionByName(linked_segments, allowMissingColumns=True)


def chain_tours(
    trips: DataFrame, longest_wait_seconds: int = 1800, block_rows: int = 100_000
) -> DataFrame:
    """Return each clean trip with its ``tour_id``, ``leg_no`` and ``idle_seconds`` since the previous leg.

    In pickup order, each trip is linked to the earliest-ending trip that has no successor and ended at its pickup
    location at most ``longest_wait_seconds`` earlier. Unmatched trips start a new tour. Tours are numbered in
    start order.
    """
    with overridden(trips.sparkSession, _STEP_SETTINGS):
        numbered_trips = add_row_numbers(
            trips.select(*TRIP_KEY, DROPOFF), [PICKUP, *ROUTE, MONTH]
        )
        numbered_trips = numbered_trips.withColumnRenamed("position", "trip")
        links = _link_trips(numbered_trips, longest_wait_seconds, block_rows)
        legs = materialize(
            _build_tour_segments(numbered_trips, links, block_rows * _BLOCKS_PER_PERIOD)
        )
        tours = _assign_tours(legs)
    return legs.join(tours.hint("merge"), "stretch").selectExpr(
        *TRIP_KEY,
        "tour_id",
        "last_leg - to_go AS leg_no",
        f"coalesce(idle_seconds, unix_seconds({PICKUP}) - free) AS idle_seconds",
    )
