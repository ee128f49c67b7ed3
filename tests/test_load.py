"""Loading clean trips over JDBC into an embedded, in-process Derby database."""

from contextlib import suppress
from dataclasses import replace

import pytest
from tests.samples import INFINITY, NAN, delivery, make_trip
from tripflow.plans.curate import write_clean
from tripflow.sinks.warehouse import WarehouseTable, scratch_table

MONTHS = (202401, 202402, 202403)
TRIPS = [
    make_trip(PULocationID=132, DOLocationID=8),
    make_trip(
        "2003-01-01 00:10:00",
        PULocationID=None,
        payment_type=None,
        fare_amount=NAN,
        tip_amount=INFINITY,
    ),
    make_trip("2024-02-01 08:00:00", source_month=202402),
]


@pytest.fixture
def clean(spark, zones, store):
    write_clean(delivery(spark, TRIPS), zones, store.clean)
    return store.clean


@pytest.fixture
def table(spark):
    return scratch_table(spark)


@pytest.fixture
def repeat_writes(monkeypatch):
    """Simulate duplicate writes, as when an executor is lost just after its commit.

    Return a function that takes the number of non-empty writes to duplicate and returns the
    list that records the row count of each write.
    """
    original_send = WarehouseTable.send
    pending_duplicates = []
    row_counts = []

    def send_with_duplicates(table, df):
        original_send(table, df)
        row_counts.append(df.count())
        with suppress(IndexError):
            if not df.isEmpty():
                pending_duplicates.pop()
                original_send(table, df)

    monkeypatch.setattr(WarehouseTable, "send", send_with_duplicates)
    return lambda num_writes: pending_duplicates.extend(range(num_writes)) or row_counts


def count_other_tables(table: WarehouseTable) -> int:
    return replace(table, name="SYS.SYSTABLES").count("TABLETYPE = 'T'") - 1


def test_sibling_table_names_are_unique_and_within_length_limit(table):
    names = {
        replace(table, name=f"taxi.{'t' * 62}{suffix}").sibling("months").name
        for suffix in "ab"
    }
    assert len(names) == 2 and all(
        name.startswith("taxi.") and len(name) < 63 for name in names
    )


def test_exists_distinguishes_missing_table_from_database_errors(table):
    assert not table.exists()
    with pytest.raises(Exception, match="not found"):
        replace(table, url="jdbc:derby:memory:absent").exists()
    with pytest.raises(Exception, match="Syntax error"):
        replace(table, name="not a name").exists()


def test_repr_hides_credentials(spark):
    # This is a dummy password used only in this test.
    url = "jdbc:postgresql://host.invalid/db?password=made-up"
    assert "made-up" not in repr(
        WarehouseTable(spark, url, "trips", {"password": "made-up"})
    )
