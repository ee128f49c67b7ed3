"""Shared CLI options and the context that resolves them to tables and services."""

import os
from argparse import ArgumentTypeError, Namespace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow import folders
from tripflow.cli.command import UsageError
from tripflow.months import month_range
from tripflow.rules import DEFAULT_RULES, RULES_BY_VERSION, Rules, read_rules
from tripflow.session import tune_for_trip_input
from tripflow.sinks.store import CuratedStore
from tripflow.sinks.warehouse import WarehouseTable
from tripflow.sources import raw_folder
from tripflow.sources.archive import Archive, read_sound
from tripflow.sources.publisher import Publisher
from tripflow.sources.trip_files import RawTripBatch
from tripflow.sources.zones import read_zones

# Read the password from the environment to keep it out of process listings and shell history.
PASSWORD_ENV_VAR = "TRIPFLOW_DB_PASSWORD"


def _parse_months(text: str) -> tuple[int, ...]:
    start, _, end = text.partition("-")
    if len(text) == 4:
        start, end = f"{text}01", f"{text}12"
    try:
        if not all(len(month) == 6 for month in (start, end or start)):
            raise ValueError("expected yyyy, yyyyMM or yyyyMM-yyyyMM")
        return month_range(int(start), int(end or start))
    except ValueError as error:
        raise ArgumentTypeError(f"{text!r}: {error}") from error


def _path(text: str) -> str:
    # An unset shell variable expands to an empty string, which would put tables at the filesystem root.
    if not text.strip():
        raise ArgumentTypeError("the path is empty")
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r}: expected KEY=VALUE")
    return key, value


def _parse_rules(text: str) -> Rules:
    try:
        return RULES_BY_VERSION.get(text) or read_rules(text)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"{text!r}: {error}") from error


_KEY_VALUE_OPTION = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

OPTIONS = {
    "--months": {
        "type": _parse_months,
        "help": "a year (2024), a month (202403) or a range (202311-202402)",
    },
    "--source": {
        "type": _path,
        "help": "base URL of the published files, or a folder that mirrors them",
    },
    "--downloads": {
        "type": int,
        "default": 8,
        "help": "most downloads at once (default: %(default)s)",
    },
    "--raw": {"type": _path, "help": "folder in which monthly files land"},
    "--zones": {"type": _path, "help": "CSV file with LocationID, Borough and Zone"},
    "--editions": {
        "type": _path,
        "help": "folder of later zone lookups, each named yyyy-MM-dd.csv by its first day",
    },
    "--store": {
        "type": _path,
        "help": "folder of the clean table, the quarantine and the ledger",
    },
    "--rules": {
        "type": _parse_rules,
        "default": DEFAULT_RULES.data_version,
        "help": f"{', '.join(RULES_BY_VERSION)} or a TOML file with your own (default: %(default)s)",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the months that the ledger shows as finished",
    },
    "--url": {"help": "JDBC address, such as jdbc:postgresql://host:5432/database"},
    "--table": {"help": "database table"},
    "--user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--jdbc-class": {
        "help": "class that implements JDBC for the database, if its jar comes from spark.jars"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most database connections at once (default: %(default)s)",
    },
    "--sync": {
        "action": "store_true",
        "help": "keep source_month in the table and load only new or changed months",
    },
    "--insert-only": {
        "action": "store_true",
        "help": "append to an existing table without creating or deleting",
    },
    "--keep-from": {
        "type": date.fromisoformat,
        "help": "first pickup day that stays in the store, as yyyy-MM-dd",
    },
    "--version": {"type": int, "help": "version of the store to go back to"},
    "--incremental": {
        "action": "store_true",
        "help": "do only what is new: curate --resume, then load --sync",
    },
    "--into": {
        "type": _path,
        "help": "folder of the tables that this command maintains",
    },
    "--max-loss": {
        "type": float,
        "default": 0.15,
        "help": "share of rows a month may lose (default: %(default)s)",
    },
    "--clean": {"type": _path, "help": "root of the clean YYYY/MM folders"},
    "--quarantine": {"type": _path, "help": "root of the quarantine YYYY/MM folders"},
    "--progress": {
        "type": _path,
        "help": "folder in which the stream remembers what it has seen",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--set": {
        **_KEY_VALUE_OPTION,
        "help": "parameter of the analysis, such as cutoff=2024-11-01",
    },
    "--data": {
        "type": _path,
        "help": "dataset folder with raw_trips.parquet, zones.parquet and so on",
    },
    "--out": {
        "type": _path,
        "help": "write the whole report as Parquet to this new folder",
    },
    "--show": {
        "type": int,
        "default": 50,
        "help": "rows of the report to print (default: %(default)s)",
    },
    "--log": {
        "type": _path,
        "help": "append log messages to this file instead of printing them",
    },
    "--conf": {**_KEY_VALUE_OPTION, "help": "Spark setting"},
}

COMMON_OPTIONS = ("--out", "--show", "--log", "--conf")
STORE_OPTIONS = "--store --clean --quarantine"
DATABASE_OPTIONS = "--user --jdbc-class --connections"


class Context:
    """Tables and services resolved lazily from a command's options.

    Opening an input also tunes scan and shuffle parallelism for its size.
    """

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self._options = options

    def fit_to(self, folder: str) -> None:
        """Tune scan and shuffle parallelism for the total size of a folder."""
        tune_for_trip_input(self.spark, folders.total_bytes(self.spark, folder))

    def _fit_to_landed(self) -> None:
        tune_for_trip_input(
            self.spark,
            raw_folder.get_landed_size_bytes(
                self.spark, self._options.raw, self._options.months
            ),
        )

    @cached_property
    def publisher(self) -> Publisher:
        """The client used to download source files."""
        source = self._options.source
        base_url = source if "://" in source else folders.as_uri(self.spark, source)
        return Publisher(base_url, connections=self._options.downloads)

    @cached_property
    def delivery(self) -> RawTripBatch:
        """The batch of landed files for the selected months that are readable with strict schema enforcement."""
        self._fit_to_landed()
        return read_sound(self.spark, self._options.raw, self._options.months)

    @cached_property
    def archive(self) -> Archive:
        """The landed files for the selected months, which may be corrupt or have schema drift."""
        self._fit_to_landed()
        return Archive(self.spark, self._options.raw, self._options.months)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return read_zones(self.spark, self._options.zones)

    @cached_property
    def store(self) -> CuratedStore:
        """The curated store, for commands that do not shuffle its existing trips."""
        return CuratedStore.under(self.spark, self._options.store)

    @cached_property
    def outputs(self) -> CuratedStore:
        """The output store: either ``--store``, or ``YYYY/MM`` folders under ``--clean`` and ``--quarantine``."""
        options = self._options
        if options.store and not (options.clean or options.quarantine):
            return self.store
        if options.store or not (options.clean and options.quarantine):
            raise UsageError("give either --store, or both --clean and --quarantine")
        return CuratedStore.in_month_folders(
            self.spark, options.clean, options.quarantine
        )

    @cached_property
    def whole_store(self) -> CuratedStore:
        """The curated store, with the session tuned for commands that may shuffle all of its data."""
        self.fit_to(self._options.store)
        return self.store

    @cached_property
    def trips(self) -> DataFrame:
        """The stored clean trips for the selected months (all by default), excluding partially written months."""
        store = self.whole_store
        return store.clean.read(
            store.without_unfinished(self._options.months or store.clean.parts())
        )

    @cached_property
    def warehouse(self) -> WarehouseTable:
        """The warehouse table, accessed over JDBC."""
        options = self._options
        settings = {
            "user": options.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
            "driver": options.jdbc_class,
        }
        properties = {key: value for key, value in settings.items() if value}
        return WarehouseTable(
            self.spark, options.url, options.table, properties, options.connections
        )
