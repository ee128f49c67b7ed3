import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_values
from tests.llm.corpora import collect_by_doc_id, documents, make_edge_case_docs
from tripflow.llm.line_dedup import (
    drop_repeated_lines,
    find_repeated_lines,
    find_repeated_lines_in_batch,
    remove_lines,
)
from tripflow.llm.sorted_runs import MERGE_SETTINGS, SortedRuns
from tripflow.session import overridden


def test_batched_dedup_matches_full_corpus_dedup(spark):
    rng = random.Random(2)
    lines = {
        doc_id: [f"a line that is number {rng.randrange(900)}" for _ in range(3)]
        + ["the footer of every page"]
        for doc_id in range(600)
    }
    doc_ids_by_line = {
        line: [doc_id for doc_id in lines if line in lines[doc_id]]
        for doc_lines in lines.values()
        for line in doc_lines
    }
    expected = {
        doc_id: [
            line
            for line in doc_lines
            if len(doc_ids_by_line[line]) < 3 or doc_id == doc_ids_by_line[line][-1]
        ]
        for doc_id, doc_lines in lines.items()
    }
    docs = documents(
        spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in lines.items()}
    )
    actual = collect_by_doc_id(
        remove_lines(docs, find_repeated_lines(docs, batches=5)).drop("document")
    )
    assert actual == {
        doc_id: {
            "n_lines": 4,
            "n_dropped": 4 - len(kept_lines),
            "kept_text": "\n".join(kept_lines),
        }
        for doc_id, kept_lines in expected.items()
    }


def test_handles_line_normalization_thresholds_and_edge_case_rows(spark):
    min_length_line = "é" * 19 + "x"
    short_line = "😀" * 19
    two_doc_line = "only two documents hold this"
    long_doc_lines = [min_length_line if i % 2 else f"line {i}" for i in range(60_000)]
    texts = {
        1: f"own\n\t{min_length_line[:-1]}X \r\n{short_line}\n{two_doc_line}\n{two_doc_line}\n",
        2: f"{min_length_line}\n{min_length_line}",
        3: f"{min_length_line.upper()}\n{short_line}\n{two_doc_line}",
        4: "\n".join(long_doc_lines),
        5: f"{min_length_line}\n{short_line}\n{min_length_line}",
        6: None,
        7: "",
    }
    docs = make_edge_case_docs(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    deduped_docs = drop_repeated_lines(docs)
    expected = texts | {
        1: f"own\n{short_line}\n{two_doc_line}\n{two_doc_line}\n",
        2: "",
        4: "\n".join(long_doc_lines[::2]),
    }
    assert deduped_docs.dtypes == docs.dtypes
    assert collect_sorted_values(
        deduped_docs, "doc_id", "text", "n_chars", "lines"
    ) == [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected.items()
    ]


def test_incremental_dedup_compacts_runs_and_supports_batch_replay(spark, tmp_path):
    def process_batch(batch_id, *line_ids):
        runs = SortedRuns(spark, str(tmp_path), buckets=2, fan_in=2)
        text = "\n".join(f"a line that is number {line_id}" for line_id in line_ids)
        return collect_sorted_values(
            find_repeated_lines_in_batch(
                documents(spark, {batch_id: text}), runs, batch_id
            ),
            "line_no",
        )

    assert [
        process_batch(0, 1, 2, 2),
        process_batch(1, 2, 3),
        process_batch(2, 4, 3, 1),
        process_batch(1, 2, 3),
    ] == [[], [0], [1, 2], [0]]
    assert len(list(tmp_path.glob("*/level-1/run-0/*.parquet"))) in (1, 2)
    with pytest.raises(ValueError, match="in order"):
        process_batch(4, 1)

    runs = SortedRuns(spark, str(tmp_path), buckets=2, fan_in=2)
    with overridden(spark, MERGE_SETTINGS):
        unseen = runs.unseen(
            spark.range(9).selectExpr("binary(string(id)) AS line_hash"), 3
        )
        plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (2, 1, 1)


def test_runs_per_level_stay_below_fan_in(spark):
    runs = SortedRuns(spark, "unused", buckets=1, fan_in=3)
    assert [runs.live_runs(n_batches) for n_batches in (0, 2, 3)] == [
        [],
        [(0, 0), (0, 1)],
        [(1, 0)],
    ]
    assert runs.live_runs(16) == [(2, 0), (1, 3), (1, 4), (0, 15)]
