"""JDBC sink for relational database tables.

Spark commits one transaction per task. If an executor is lost after committing but before reporting
success, the task is retried and inserts duplicate rows. Each load is therefore validated against
its expected row count and retried on a mismatch.
"""

import logging
import re
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, Self
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.functions.numbers import finite_or_null
from tripflow.schema import MONTH, Schema
from tripflow.scratch import scratch_folder
from tripflow.session import run_concurrently, is_single_process, literal_table

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripflow.warehouse.url"

# SQLSTATE codes for a missing table or schema in PostgreSQL, Derby and ODBC-style databases.
_MISSING_TABLE_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")

# PostgreSQL silently truncates identifiers to this many bytes, which could cause table name collisions.
_MAX_IDENTIFIER_LENGTH = 63
_TABLE_NAME_PATTERN = re.compile(
    r'(?P<schema>.*?)(?P<quote>"?)(?P<table>(?<=")(?:[^"]|"")+|[^."]+)(?P=quote)'
)

# The database sums this column as a control total alongside the row count.
_AMOUNT_COLUMN = "total_amount"


class LoadTotals(NamedTuple):
    """The row count and control total of a load, computed by the database."""

    loaded_rows: int
    loaded_amount: float | None


class LoadError(RuntimeError):
    """Raised when the loaded row count differs from the expected count on every attempt."""


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since not all databases support them."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


@dataclass(frozen=True)
class WarehouseTable:
    """A database table accessed over JDBC. Only one job may write to it at a time.

    Attributes:
        url: The JDBC URL, such as ``jdbc:postgresql://host:5432/database``.
        name: The table name as written in SQL, schema-qualified if needed.
        properties: Connection properties such as ``user``, ``password`` and the JDBC ``driver`` class.
        connections: The maximum number of concurrent read or write connections.
        batch_rows: The number of rows written or fetched per round trip.
        attempts: The maximum number of write attempts when row count validation fails.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 5_000
    attempts: int = 3

    def sibling(self, suffix: str) -> Self:
        """Return a table in the same schema with a suffixed name, handling quoted and overlong identifiers."""
        schema, quote, table = _TABLE_NAME_PATTERN.fullmatch(self.name).groups()
        name = f"{table}_{suffix}"
        if len(name.encode()) > _MAX_IDENTIFIER_LENGTH:
            name = f"tripflow_{zlib.crc32(table.encode()):08x}_{suffix}"
        return replace(self, name=f"{schema}{quote}{name}{quote}")

    def _options(self) -> dict[str, str]:
        tuning_options = {
            "numPartitions": self.connections,
            "batchsize": self.batch_rows,
            "fetchsize": self.batch_rows,
        }
        return {
            "url": self.url,
            "dbtable": self.name,
            **tuning_options,
            **self.properties,
        }

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # DriverManager only finds a driver from ``spark.jars`` after Spark has registered it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)

    def _select(self, columns: str, condition: str) -> list[Any]:
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(
                f"SELECT {columns} FROM {self.name} WHERE {condition}"
            )
            result_set.next()
            return [
                result_set.getObject(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def count(self, condition: str = "1 = 1") -> int:
        """Count the rows matching a SQL condition directly in the database."""
        return self._select("COUNT(*)", condition)[0]

    def exists(self) -> bool:
        """Return whether the table exists. Connection and permission errors are propagated."""
        try:
            self.count("1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _MISSING_TABLE_SQLSTATES:
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Read the table over a single connection. Intended for small tables."""
        return self.spark.read.format("jdbc").options(**self._options()).load()

    def read_split(self, column: str, start: date, end: date) -> DataFrame:
        """Read all rows in parallel, range-partitioned on ``column``. The bounds should span most values and do not filter rows."""
        partition_options = {
            "partitionColumn": column,
            "lowerBound": start.isoformat(),
            "upperBound": end.isoformat(),
        }
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(), **partition_options)
            .load()
        )

    def send(self, df: DataFrame) -> None:
        """Apply ``nullify_non_finite`` and append without row count validation, creating the table if needed."""
        nullify_non_finite(df).write.format("jdbc").options(**self._options()).mode(
            "append"
        ).save()

    def create(self, schema: Schema, index_column: str | None = None) -> None:
        """Create the table if it does not exist, using Spark's JDBC type mapping and an optional single-column index."""
        if self.exists():
            return
        self.send(literal_table(self.spark, [], schema))
        if index_column:
            self.execute(
                f'CREATE INDEX tripflow_{uuid.uuid4().hex[:12]} ON {self.name} ("{index_column}")'
            )

    def _send_counted(
        self,
        df: DataFrame,
        expected_count: int,
        condition: str,
        rollback: Callable[[], None],
    ) -> LoadTotals:
        for _ in range(self.attempts):
            self.send(df)
            totals = LoadTotals(
                *self._select(f'COUNT(*), SUM("{_AMOUNT_COLUMN}")', condition)
            )
            if totals.loaded_rows == expected_count:
                return totals
            log.warning(
                "%s received %d rows instead of %d; undoing them",
                self.name,
                totals.loaded_rows,
                expected_count,
            )
            rollback()
        raise LoadError(
            f"{self.name} did not receive exactly {expected_count} rows in {self.attempts} attempts"
        )

    def append(
        self,
        trips_df: DataFrame,
        expected_counts: Mapping[int, int],
        columns: Sequence[str],
    ) -> dict[int, LoadTotals]:
        """Append the given columns for each month in ``expected_counts``, validating row counts and creating the table if needed.

        Each month is loaded into its own staging table and promoted to the target in one transaction. This makes
        each month atomic, and duplicates from a task retry only require reloading that month. Connections
        are split across several months because concurrent writers to the same table block each other.
        """
        schema = dict(trips_df.select(*columns).dtypes)
        totals_by_month = {}
        for months in batched(sorted(expected_counts), max(1, self.connections // 2)):
            with ExitStack() as stack:
                staging_tables = [
                    stack.enter_context(
                        self._stage(schema, self.connections // len(months))
                    )
                    for _ in months
                ]
                load_actions = [
                    partial(
                        staging_table._fill,
                        trips_df.where(F.col(MONTH) == month).select(*columns),
                        expected_counts[month],
                    )
                    for month, staging_table in zip(months, staging_tables, strict=True)
                ]
                batch_totals = run_concurrently(
                    self.spark, load_actions, at_once=len(load_actions)
                )
                for month, staging_table, totals in zip(
                    months, staging_tables, batch_totals, strict=True
                ):
                    self._promote(staging_table, columns)
                    log.info(
                        "appended %d rows of month %d to %s",
                        totals.loaded_rows,
                        month,
                        self.name,
                    )
                    totals_by_month[month] = totals
        self.create(schema)
        return totals_by_month

    @contextmanager
    def _stage(self, schema: Schema, connections: int) -> Iterator[Self]:
        name = f"{_TABLE_NAME_PATTERN.fullmatch(self.name)['schema']}tripflow_stage_{uuid.uuid4().hex[:12]}"
        staging_table = replace(self, name=name, connections=connections)
        staging_table.create(schema)
        try:
            yield staging_table
        finally:
            if staging_table.exists():
                staging_table.execute(f"DROP TABLE {name}")

    def _fill(self, trips_df: DataFrame, expected_count: int) -> LoadTotals:
        return self._send_counted(
            trips_df,
            expected_count,
            "1 = 1",
            partial(self.execute, f"TRUNCATE TABLE {self.name}"),
        )

    def _promote(self, staging_table: Self, columns: Sequence[str]) -> None:
        if self.exists():
            column_list = ", ".join(f'"{name}"' for name in columns)
            self.execute(
                f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table.name}"
            )
        else:
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby")
                else "ALTER TABLE {} RENAME TO {}"
            )
            self.execute(
                rename_sql.format(
                    staging_table.name,
                    self.name.removeprefix(
                        _TABLE_NAME_PATTERN.fullmatch(self.name)["schema"]
                    ),
                )
            )

    def delete_where(self, column: str, values: Collection[int]) -> None:
        """Delete rows where the integer ``column`` is in ``values``."""
        self.execute(f"DELETE FROM {self.name} WHERE {_in_predicate(column, values)}")

    def replace_where(
        self,
        trips_df: DataFrame,
        expected_count: int,
        column: str,
        values: Collection[int],
    ) -> LoadTotals:
        """Replace rows where ``column`` is in ``values`` with ``trips_df`` and validate the row count. The table must exist."""
        delete_matching = partial(self.delete_where, column, values)
        delete_matching()
        return self._send_counted(
            trips_df, expected_count, _in_predicate(column, values), delete_matching
        )


def _in_predicate(column: str, values: Collection[int]) -> str:
    value_list = ", ".join(f"{value:d}" for value in values)
    return f'"{column}" IN ({value_list})' if values else "1 = 0"


def scratch_table(spark: SparkSession) -> WarehouseTable:
    """Return a uniquely named table for test loads.

    Uses the database configured by ``spark.tripflow.warehouse.url``. If unset, a local session falls back
    to an embedded Derby database in a scratch directory, accessible only to this process.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url is None:
        scratch_uri = urlparse(
            folders.as_uri(spark, scratch_folder(spark, "warehouse"))
        )
        if not is_single_process(spark) or scratch_uri.scheme != "file":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:{unquote(scratch_uri.path)};create=true"
    return WarehouseTable(spark, url, f"trips_{uuid.uuid4().hex[:12]}")
