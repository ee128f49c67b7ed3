"""Check the skew-resistant operators against a plain per-group sort."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.samples import NAN, make_edge_case_trips, make_raw_df
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.joins import null_safe_join
from tripflow.operators.lanes import union_with_salt
from tripflow.operators.positions import add_row_numbers
from tripflow.operators.quantiles import exact_quantiles, interpolated, nearest_rank
from tripflow.operators.reshaping import repeat_rows
from tripflow.operators.survivors import flag_first, keep_first
from tripflow.reports import timeline
from tripflow.scratch import materialize
from tripflow.session import literal_table, overridden

SCHEMA = {"id": "int", "team": "string", "value": "double"}


@pytest.fixture(scope="module")
def members() -> list[tuple]:
    rng = random.Random(5)
    teams = ["hot"] * 6 + ["a", "b", None]
    return [
        (0, "alone", 3.0),
        *((n, rng.choice(teams), rng.randrange(90) / 4) for n in range(1, 700)),
    ]


@pytest.fixture(autouse=True)
def groups_span_tasks(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def sorted_teams(members: list[tuple]) -> dict[str, list[tuple]]:
    teams = defaultdict(list)
    for member in sorted(members, key=lambda member: (member[2], member[0])):
        teams[member[1]].append(member)
    return teams


def test_rows_are_numbered_across_partitions(spark, members):
    numbered_df = add_row_numbers(
        literal_table(spark, members, SCHEMA), ["value", "id"], ["team"]
    )
    teams = sorted_teams(members).values()
    expected = [
        (member[0], row_number, len(team))
        for team in teams
        for row_number, member in enumerate(team, 1)
    ]
    assert collect_sorted_values(numbered_df, "id", "position", "group_size") == sorted(
        expected
    )


def test_quantiles_match_numpy(spark, members):
    df = literal_table(spark, [*members, (-1, "a", None), (-2, "a", NAN)], SCHEMA)
    actual_df = exact_quantiles(
        df, "value", ["team"], low=nearest_rank(25), high=interpolated(95)
    )
    values_by_team = {
        name: [member[2] for member in team]
        for name, team in sorted_teams(members).items()
    }
    expected = [
        (
            name,
            len(values),
            np.percentile(values, 25, method="inverted_cdf"),
            np.percentile(values, 95),
        )
        for name, values in values_by_team.items()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_first_row_per_key_is_kept_or_flagged_once(spark, members):
    df = literal_table(spark, members * 2, SCHEMA).repartition(5)
    expected_ids = sorted(team[0][0] for team in sorted_teams(members).values())
    flagged_df = flag_first(df, ["team"], ["value", "id"], "is_first")
    assert (
        collect_sorted_values(keep_first(df, ["team"], ["value", "id"]), "id")
        == expected_ids
    )
    assert collect_sorted_values(flagged_df.where("is_first"), "id") == expected_ids
    assert flagged_df.count() == 2 * len(members)


def test_null_safe_join_matches_null_keys(spark):
    left_df = literal_table(
        spark, [(None, 1), (0, 2), (5, 3)], {"key": "int", "a": "int"}
    )
    right_df = literal_table(spark, [(None, 8), (5, 9)], {"key": "int", "b": "int"})
    assert collect_sorted_values(
        null_safe_join(left_df, right_df, ["key"], "left"), "a", "b"
    ) == [(1, 8), (2, None), (3, 9)]


def test_repeat_rows_expands_counts_in_chunks(spark):
    counts = {1: 0, 2: 1, 3: 10, 4: 25}
    expanded_df = repeat_rows(
        literal_table(spark, counts.items(), {"id": "int", "copies": "bigint"}),
        "copies",
        chunk=10,
    )
    assert Counter(collect_sorted_values(expanded_df, "id")) == Counter(counts)


def test_skewed_bucket_is_salted_and_events_are_replicated_per_salt(spark):
    probes_df = spark.range(1000).selectExpr("id", "if(id < 990, 0, 1) AS bucket")
    events_df = spark.range(6).selectExpr("id", "int(id % 2) AS bucket")
    salt_counts_df = (
        union_with_salt(probes_df, events_df, ["bucket"], lane_rows=100)
        .groupBy("bucket", "lane", "is_probe")
        .count()
    )
    assert max(collect_sorted_values(salt_counts_df.where("is_probe"), "count")) < 150
    assert collect_sorted_values(
        salt_counts_df.where("NOT is_probe"), "bucket", "count"
    ) == [(0, 3)] * 10 + [(1, 3)]


@pytest.mark.parametrize(
    "report", [timeline.next_pickup_wait, timeline.trailing_hour_conditions]
)
def test_salting_does_not_change_report_output(spark, zones, report):
    trips_df = materialize(
        clean_trips(
            make_raw_df(spark, make_edge_case_trips(4, (202405, 202406), 900)), zones
        )
    )
    assert_same_rows(
        collect_rows(report(trips_df, lane_rows=3)), collect_rows(report(trips_df))
    )
