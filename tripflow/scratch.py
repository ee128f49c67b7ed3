"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow import folders
from tripflow.session import is_single_process

_owned_folders: dict[str, list[str]] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path and register it with the current Spark application."""
    path = f"{_get_scratch_root(spark)}/tripflow-{label}-{uuid.uuid4().hex}"
    _owned_folders.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. DataFrames that read them become unusable."""
    tracked_paths = _owned_folders.setdefault(spark.sparkContext.applicationId, [])
    initial_count = len(tracked_paths)
    try:
        yield
    finally:
        while len(tracked_paths) > initial_count:
            fs, path = folders.get_fs_and_path(spark, tracked_paths.pop())
            fs.delete(path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once, write it to Parquet and read it back.

    This truncates the lineage and gives the planner accurate size statistics: a join broadcasts the
    result only if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.options(**folders.NO_CHECKSUM_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if partition_by else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
