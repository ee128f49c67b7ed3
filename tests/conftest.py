"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import samples
from tripflow.schema import ZONE_SCHEMA
from tripflow.session import build_session, literal_table
from tripflow.sinks.store import CuratedStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tripflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # No test runs long enough for the JVM's optimising compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small, dense edge-case dataset with ties, nulls, NaN, invalid timestamps and one hot key."""
    original = samples.make_edge_case_trips(
        seed=1, months=(202405, 202406, 202407), count=900
    )
    retained = [
        row for i, row in enumerate(original) if row["source_month"] == 202406 and i % 4
    ]
    amended = [
        row | {"tip_amount": 9.0} if i % 5 == 0 else row
        for i, row in enumerate(retained)
    ]
    reissued = amended + samples.make_edge_case_trips(
        seed=2, months=(202406, 202408), count=120
    )
    return samples.write_dataset(tmp_path_factory.mktemp("awkward"), original, reissued)


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with a single all-null trip, which yields no clean or quarantined trips."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("barren"), [{"source_month": 202401}], []
    )


@pytest.fixture(scope="session")
def zones(spark: SparkSession) -> DataFrame:
    return literal_table(spark, samples.ZONES, ZONE_SCHEMA)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> CuratedStore:
    return CuratedStore.under(spark, str(tmp_path / "store"))
