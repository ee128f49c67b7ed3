"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "count",
        "start",
        "end",
        "kind",
        "value",
        "row",
        "place",
        "document",
        "lines",
        "dropped",
        "batch",
    ),
    *(
        "rank",
        "digest",
        "shard",
        "root",
        "parent",
        "class_id",
        "n_tokens",
        "label",
        "item_id",
        "_lane",
        "a.b",
    ),
)


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce no common phrases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_sentence(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    )


def make_edge_case_docs(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents from ``texts``, adding a null-id row, duplicate ids and columns with conflicting names."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    docs = documents(
        spark,
        [
            (None, text),
            (doc_id, text),
            (doc_id, None),
            (doc_id, text[:-1]),
            *texts.items(),
        ],
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
