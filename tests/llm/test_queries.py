"""Tests for the built-in queries and the pipeline on complete corpus directories."""

import re
import zlib
from itertools import accumulate, pairwise

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpora import (
    collect_by_doc_id,
    random_words,
    random_sentence,
    make_edge_case_docs,
)
from tests.samples import data_file_mtimes
from tripflow.llm import queries
from tripflow.llm.shuffles import salted_join
from tripflow.llm.subwords import Subwords
from tripflow.session import run_concurrently
from tripflow.sqlfiles import read_sql_file

QUERIES = (
    *(
        queries.decontamination,
        queries.substring_dedup,
        queries.sequence_packing,
        queries.secret_scan,
    ),
    *(
        queries.personal_data,
        queries.quality_classifier,
        queries.line_dedup,
        queries.exact_dedup,
    ),
    *(queries.language_scores, queries.jaccard_join, corpus_pipeline.run),
)


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.line_dedup, queries.substring_dedup]
)
def test_query_matches_reference_sql(spark, small_dir, query):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = conn.sql(read_sql_file("tripflow.llm", query.__name__))
    actual_df = query(spark, small_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(collect_rows(actual_df), expected.fetchall())


def test_quality_classifier_predicts_held_out_labels(spark, medium_dir):
    scored_docs = collect_by_doc_id(queries.quality_classifier(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored_docs.items()
    )
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scored_docs[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        predictions = [
            scored_docs[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_empty_corpus_returns_empty_results(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        rows = pq.read_table(f"{small_dir}/{table}.parquet")
        pq.write_table(
            rows if table == "benchmark" else rows[:0], tmp_path / f"{table}.parquet"
        )
    results = run_concurrently(
        spark, [lambda query=query: query(spark, str(tmp_path)) for query in QUERIES]
    )
    for query, result in zip(QUERIES, results, strict=True):
        assert (
            result.dtypes[0] == ("doc_id", "bigint") and not result.collect()
        ), query.__name__
        if query in (queries.secret_scan, queries.personal_data):
            assert not re.search(
                "Python|Pandas|Arrow|RDD",
                result._jdf.queryExecution().analyzed().toString(),
            )


def test_each_pipeline_stage_removes_expected_docs_with_edge_case_input(
    spark, tmp_path
):
    benchmark_text = random_sentence(100, 40)
    footer = "a footer that several pages share"
    words = random_words(101, 200)
    texts = {doc_id: random_sentence(doc_id, 30 * doc_id) for doc_id in range(1, 21)}
    # Synthetic low-quality documents.
    texts |= {
        doc_id: "!! ".join(random_words(doc_id, 40)).upper() for doc_id in range(21, 26)
    }
    texts |= {
        doc_id: f"{random_sentence(doc_id, 50)}\n{footer}" for doc_id in (30, 31, 32)
    }
    texts |= {
        40: " ".join(words),
        41: " ".join(words[:-1]),
        42: " ".join(words),
        50: f"{random_sentence(50, 30)} {benchmark_text}",
    }
    texts |= {60: None, 61: "", 62: random_sentence(62, 30_000)}
    tables = {
        "labels": {"doc_id": range(1, 25), "quality": [1] * 20 + [0] * 4},
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    docs_df = make_edge_case_docs(spark, texts)
    output_dir = tmp_path / "out"
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.publish(spark, str(tmp_path), str(output_dir))

    results = [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        set(texts),
        *(set(collect_sorted_values(result, "doc_id")) for result in results),
    ]
    assert [before - after for before, after in pairwise(remaining_ids)] == [
        {21, 22, 23, 24, 25},
        set(),
        {41, 42, 61},
        {50},
        set(),
    ]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    decode = Subwords().encoding.decode
    decoded_texts = {}
    for row in pq.read_table(output_dir / "sequences").to_pylist():
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise(accumulate(row["lengths"], initial=0)), strict=True
        ):
            decoded_texts[doc_id] = decode(row["token_ids"][start : end - 1])
    assert [decoded_texts[doc_id] for doc_id in (30, 32, 60)] == [
        random_sentence(30, 50),
        texts[32],
        "",
    ] and set(decoded_texts) == remaining_ids[-1]
    mtimes_before = data_file_mtimes(output_dir)
    corpus_pipeline.publish(spark, str(tmp_path), str(output_dir))
    assert data_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, nullif(id % 100, 5)) AS key"
    )
    lookup_df = skewed_df.where("key < 50").groupBy("key").count()
    assert_same_rows(
        collect_rows(salted_join(skewed_df, lookup_df, "key", "count", how=how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
