"""End-to-end CLI tests, from published files to the warehouse. The source mirror and its trips are synthetic."""

from pathlib import Path

import pytest

from tests.comparing import collect_sorted_values
from tests.samples import ZONES, data_file_mtimes, to_parquet_bytes, make_trip
from tripflow.cli import COMMANDS, EXIT_NEEDS_ATTENTION, main
from tripflow.sinks.warehouse import scratch_table
from tripflow.sources.raw_folder import file_name


@pytest.fixture
def warehouse(spark):
    return scratch_table(spark)


@pytest.fixture
def tripflow(tmp_path, warehouse):
    """Return a CLI runner that supplies a test default for each option listed without a value."""
    (tmp_path / "source").mkdir()
    for month in (202401, 202402):
        trips = [
            make_trip(),
            make_trip(),
            make_trip(PULocationID=132, passenger_count=0),
        ]
        (tmp_path / "source" / file_name(month)).write_bytes(to_parquet_bytes(trips))
    records = [("LocationID", "Borough", "Zone"), *ZONES]
    (tmp_path / "zones").write_text(
        "\r".join(",".join(map(str, record)) for record in records), encoding="utf-8"
    )
    defaults = {
        "months": "202401-202402",
        "url": warehouse.url,
        "table": warehouse.name,
    }

    def run_command(command: str, options: str, **overrides: str) -> int:
        option_values = {
            name: defaults.get(name, tmp_path / name) for name in options.split()
        } | overrides
        return main(
            [
                *command.split(),
                *(f"--{name}={value}" for name, value in option_values.items()),
            ]
        )

    return run_command


def test_pipeline_runs_stage_by_stage(tripflow, warehouse, tmp_path):
    assert tripflow("audit", "months raw") == EXIT_NEEDS_ATTENTION
    for command, options in [
        ("extract", "months source raw"),
        ("repair", "months source raw"),
        ("audit", "months raw"),
        ("inspect", "months raw"),
        ("drift", "raw"),
        ("curate", "months raw zones store"),
        ("load --sync", "months store url table"),
        ("reconcile", "months store url table"),
        ("release", "store"),
        ("verify", "store"),
        ("compact", "store into"),
        ("export", "months store clean quarantine"),
    ]:
        assert tripflow(command, options) == 0, command
    assert warehouse.count() == 2
    assert tripflow("reconcile", "months store url table") == EXIT_NEEDS_ATTENTION

    adopted_store_path = str(tmp_path / "adopted")
    assert tripflow("adopt", "months clean quarantine", store=adopted_store_path) == 0
    assert tripflow("load --sync", "months url table", store=adopted_store_path) == 0
    assert warehouse.count() == 4


def test_run_reports_missing_month_and_loads_available_months(
    spark, tripflow, warehouse, tmp_path
):
    assert (
        tripflow("run", "source raw zones store url table out", months="202401-202403")
        == EXIT_NEEDS_ATTENTION
    )
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == [
        (202401, "fetched", 3, 1, 1, 1, 15.0),
        (202402, "fetched", 3, 1, 1, 1, 15.0),
        (202403, "failed", 0, 0, 0, 0, None),
    ]
    assert warehouse.count() == 2


def test_month_partitions_under_separate_roots_are_written_and_loaded_in_place(
    tripflow, warehouse, tmp_path
):
    assert tripflow("run", "months source raw zones clean quarantine url table") == 0
    assert tripflow("curate", "months raw zones clean quarantine") == 0
    for root in ("clean", "quarantine"):
        assert (
            len(
                list(
                    (tmp_path / root).glob(
                        "2024/0[12]/pickup_date=2024-01-03/*.parquet"
                    )
                )
            )
            == 2
        )
    assert tripflow("load --insert-only", "months clean url table") == 0
    assert warehouse.count() == 4


def test_incremental_runs_add_only_new_months(tripflow, warehouse, tmp_path):
    options = "months source raw zones store url table"
    assert tripflow("run --incremental", options, months="202401") == 0
    january_mtimes = data_file_mtimes(tmp_path / "store" / "clean")
    for _ in range(2):
        assert tripflow("run --incremental", options) == 0
        assert warehouse.count() == 2
    assert (
        january_mtimes.items() < data_file_mtimes(tmp_path / "store" / "clean").items()
    )


@pytest.mark.parametrize(
    ("command", "options"), [("watch", "progress"), ("backfill", "months")]
)
def test_analyse_reads_watch_and_backfill_output(tripflow, capsys, command, options):
    tripflow("extract", "months source raw")
    assert tripflow(command, f"raw zones store {options}") == 0
    assert tripflow("analyse route_matrix", "store zones") == 0
    assert "|Old Market |Mill Lane   |2    |" in capsys.readouterr().out


@pytest.fixture
def curated(tripflow):
    tripflow("extract", "months source raw")
    tripflow("curate", "months raw zones store")


@pytest.mark.usefixtures("curated")
def test_commands_write_derived_tables(spark, tripflow, tmp_path):
    for command, options, table, expected_count in [
        ("merge", "months raw zones", "", 2),
        ("gate --max-loss 0.7", "months raw zones", "published", 2),
        ("summarise", "months store", "totals", 1),
        ("star", "store zones", "fact_trip", 2),
        ("follow zone_demand", "raw zones progress", "", 4),
        ("publish", "months raw zones", "versions/1", 2),
        ("archive --keep-from 2024-02-01", "store", "clean", 2),
    ]:
        output_dir = tmp_path / command.split()[0]
        assert tripflow(command, options, into=output_dir) == 0, command
        assert (
            spark.read.parquet(str(output_dir / table)).count() == expected_count
        ), command
    assert tripflow("rollback --version 1", "months", into=tmp_path / "publish") == 0


@pytest.mark.usefixtures("curated")
def test_restate_reads_zone_lookup_versions_from_directory(tripflow, store, tmp_path):
    (tmp_path / "editions").mkdir()
    (tmp_path / "editions" / "2024-01-01.csv").write_text(
        "LocationID,Borough,Zone\n4,Centre,New Market\n"
    )
    assert tripflow("restate", "store zones editions") == 0
    assert (
        collect_sorted_values(store.clean.read(), "Pickup_Zone", "Dropoff_Zone")
        == [("New Market", None)] * 2
    )


def test_loads_rules_from_file(tripflow, store, tmp_path):
    (tmp_path / "rules").write_text('data_version = "v2"\nairport_ids = [4]\n')
    tripflow("extract", "months source raw")
    assert tripflow("curate", "months raw zones store rules") == 0
    assert (
        collect_sorted_values(store.clean.read(), "data_version", "is_airport_trip")
        == [("v2", True)] * 2
    )


@pytest.mark.parametrize(
    "text",
    [
        "airport_ids = [4]",
        'data_version = "v1.0"',
        'data_version = "v2"\nairports = []',
    ],
)
def test_rejects_rules_without_new_version_or_with_unknown_keys(
    tripflow, tmp_path, text
):
    (tmp_path / "rules").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        tripflow("verify", "store rules")


@pytest.mark.usefixtures("curated")
def test_analyse_parses_number_date_list_and_string_parameters(tripflow, capsys):
    for analysis, expected_output in [
        ("occupied_time_by_hour --set year=2024", "|2024-01-03 12:00:00|2    |1200 "),
        ("backtest_durations --set cutoff=2024-01-01", "|10.0         |15.0"),
        ("airport_traffic --set airport_ids=[7]", "|7         |to "),
        ("clock_change_trips --set time_zone=Europe/Paris", "|is_recovered|"),
    ]:
        assert tripflow(f"analyse {analysis}", "months raw zones store") == 0
        assert expected_output in capsys.readouterr().out


def test_reads_arguments_from_file(spark, small_dir, tmp_path, capsys):
    Path(tmp_path, "arguments").write_text(f"--data\n{small_dir}\n")
    assert main(["query", "available_months", f"@{tmp_path}/arguments"]) == 0
    assert "|202408      |false" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "options", "given", "message"),
    [
        ("extract", "months source", {}, "--raw"),
        ("extract", "months source", {"raw": ""}, "the path is empty"),
        ("audit", "raw", {"months": "202413"}, "202413"),
        ("analyse route_matrix", "store", {}, "needs --zones"),
        ("analyse occupied_time_by_hour", "store", {}, "needs --set year=VALUE"),
        ("analyse top_routes --set size=3", "store zones", {}, "are: places"),
        ("follow zone_demand", "raw into progress", {}, "needs --zones"),
        ("curate", "months raw zones clean", {}, "both --clean and --quarantine"),
        ("load", "months url table", {}, "either --store or --clean"),
        ("rollback --version 1", "months into", {}, "are: []"),
        ("verify", "store", {"rules": "v9"}, "'v9'"),
        ("verify", "store", {"out": "/"}, "exists already"),
    ],
)
def test_rejects_invalid_options(tripflow, capsys, command, options, given, message):
    with pytest.raises(SystemExit, match="2"):
        tripflow(command, options, **given)
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("name", [command.run.__name__ for command in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"tripflow {name}" in capsys.readouterr().out
