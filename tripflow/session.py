"""Spark session configuration and helpers for running concurrent actions."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.schema import Schema, to_ddl

# Trip timestamps are wall-clock times stored as UTC, so they only display correctly in UTC. Joins on
# zones and routes are always skewed, so skew join optimization is worth an extra shuffle. Trip files
# are highly compressed, so the cost of opening one is small relative to decoding it.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "256k",
}

# This much compressed Parquet expands to a few hundred megabytes during a sort.
_INPUT_BYTES_PER_SHUFFLE_TASK = 64 * 1024 * 1024
# Above this limit, tracking shuffle blocks costs more than spilling.
_MAX_SHUFFLE_PARTITIONS = 100_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Trips expand to 10-20x their Parquet size in a sort or hash table. Shuffles distribute rows less evenly than
# scans, so shuffle tasks target half this size.
_TRIP_BYTES_PER_SCAN_TASK = 16 * 1024 * 1024
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_MIN_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"

_override_lock = threading.Lock()
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}


def build_session(
    app_name: str = "tripflow", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Master and memory settings are left to the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(options or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _increase_partitions(
    spark: SparkSession, config_key: str, num_tasks: float, default: int
) -> None:
    num_partitions = min(math.ceil(num_tasks), _MAX_SHUFFLE_PARTITIONS)
    if num_partitions > int(spark.conf.get(config_key, None) or default):
        spark.conf.set(config_key, num_partitions)


def tune_shuffle_partitions(
    spark: SparkSession,
    input_bytes: int,
    task_bytes: int = _INPUT_BYTES_PER_SHUFFLE_TASK,
) -> None:
    """Increase the initial shuffle partition count if it is too low for the Parquet input size.

    The count is never reduced, because adaptive query execution (AQE) coalesces small partitions.
    """
    _increase_partitions(
        spark,
        _INITIAL_PARTITIONS_SETTING,
        input_bytes / task_bytes,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def tune_for_trip_input(spark: SparkSession, input_bytes: int) -> None:
    """Cap the trip Parquet bytes per task, so larger inputs increase task count rather than task size.

    By default, Spark splits scans and coalesces shuffles into one task per core, up to limits in compressed bytes.
    Settings that already yield smaller tasks are preserved. A scan task still reads at least one full row group.
    """
    max_partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
        )
    )
    spark.conf.set(
        _MAX_PARTITION_BYTES_SETTING,
        min(max_partition_bytes, _TRIP_BYTES_PER_SCAN_TASK),
    )
    task_bytes = _TRIP_BYTES_PER_SCAN_TASK // 2
    tune_shuffle_partitions(spark, input_bytes, task_bytes)
    _increase_partitions(
        spark,
        _MIN_PARTITIONS_SETTING,
        input_bytes / task_bytes,
        spark.sparkContext.defaultParallelism,
    )


def adaptive_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that enable AQE in another session with this session's initial shuffle partition count."""
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return {
        "spark.sql.adaptive.enabled": "true",
        _INITIAL_PARTITIONS_SETTING: num_partitions,
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs entirely on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and can access its embedded resources."""
    return is_local(spark) and not spark.sparkContext.master.startswith("local-cluster")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Overrides are reference-counted so threads can share them; the last to exit restores the original value.
    """
    with _override_lock:
        for key, value in settings.items():
            ref_count, original_value = _overrides.get((id(spark), key)) or (
                0,
                spark.conf.get(key, None),
            )
            spark.conf.set(key, value)
            _overrides[id(spark), key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                ref_count, original_value = _overrides.pop((id(spark), key))
                if ref_count > 1:
                    _overrides[id(spark), key] = (ref_count - 1, original_value)
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows, with an exact size known to the optimizer."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
