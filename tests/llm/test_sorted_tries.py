import random
from collections import defaultdict

import pytest

from tests.comparing import collect_rows
from tripflow.llm import sorted_tries
from tripflow.llm.sorted_tries import find_shared_nodes
from tripflow.session import literal_table


def sorted_leaves(spark, paths):
    leaves_df = literal_table(
        spark, paths.items(), {"doc_id": "bigint", "path": "array<bigint>"}
    )
    return leaves_df.repartitionByRange(5, "path", "doc_id").sortWithinPartitions(
        "path"
    )


def brute_force_shared_nodes(paths):
    docs_by_node = defaultdict(list)
    for doc_id, path in paths.items():
        for node in path:
            docs_by_node[node].append(doc_id)
    return sorted(
        (
            doc_id,
            level,
            node,
            len(docs_by_node[node]),
            min(docs_by_node[node]),
            len(docs_by_node[path[level - 1]]) if level else None,
        )
        for doc_id, path in paths.items()
        for level, node in enumerate(path)
        if len(docs_by_node[node]) > 1
    )


@pytest.mark.parametrize("page_leaves", [1, 7, 512])
def test_node_stats_are_aggregated_across_pages_and_partitions(spark, page_leaves):
    rng = random.Random(5)
    labels = {
        doc_id: 155_555 if doc_id % 3 == 0 else rng.randrange(150_000, 170_000)
        for doc_id in range(-50, 700)
    }
    paths = {
        doc_id: [label // 100, label // 10, label] for doc_id, label in labels.items()
    }
    assert sorted(
        collect_rows(find_shared_nodes(sorted_leaves(spark, paths), page_leaves))
    ) == brute_force_shared_nodes(paths)


@pytest.mark.parametrize("paths", [{}, {1: [1, 10], 2: [2, 20]}])
def test_disjoint_paths_return_no_rows(spark, paths):
    assert find_shared_nodes(sorted_leaves(spark, paths)).isEmpty()


def test_hot_node_is_joined_per_page_not_per_leaf(spark, monkeypatch):
    salted_join = sorted_tries.salted_join
    join_input_counts = []

    def salted_join_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return salted_join(df, *args, **kwargs)

    monkeypatch.setattr(sorted_tries, "salted_join", salted_join_spy)
    shared_nodes_df = find_shared_nodes(
        sorted_leaves(spark, dict.fromkeys(range(20_000), [1, 10]))
    )
    assert shared_nodes_df.where("size = 20000 AND least = 0").count() == 40_000
    assert sum(join_input_counts) < 100
