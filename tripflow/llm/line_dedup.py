"""Remove boilerplate lines that recur across documents, such as menus and license notices.

Texts are split on line feeds; a null or empty text is one empty line. A line's deduplication *key* is the line
with surrounding whitespace trimmed and ASCII letters lowercased. Documents are processed in batches. Each batch
is merge-anti-joined against the sorted runs of all earlier keys, and its new keys are appended as a new run. The
document that introduces a key keeps all its lines with that key; occurrences in other documents are duplicates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import WHITE_SPACE, ascii_lower, dedup_by_doc_id, text_or_empty
from tripflow.llm.shuffles import (
    salted_join,
    get_shuffle_partitions,
    store,
    no_broadcast,
)
from tripflow.llm.sorted_runs import SortedRuns
from tripflow.scratch import scratch_folder


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and a 128-bit ``line_hash`` for lines whose key is at least ``min_chars`` long."""
    lines = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(trimmed), 256), 1, 32))
    return lines.where(F.length(trimmed) >= min_chars).select(
        "doc_id", "line_no", line_hash.alias("line_hash")
    )


def _ingest_and_find_duplicates(
    lines: DataFrame, runs: SortedRuns, batch_id: int
) -> DataFrame:
    """Add a batch's keys to the runs and return its duplicate lines. A new key is kept in its largest ``doc_id``."""
    new_keys = runs.add(
        lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id")), batch_id
    )
    return lines.join(new_keys, ["line_hash", "doc_id"], "left_anti")


def _batch_by_descending_id(docs: DataFrame, batches: int) -> Column:
    """Assign documents to roughly equal batches, largest ids first. The boundaries do not affect the deduplication."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    return sum(
        ((F.col("doc_id") <= bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )


def find_repeated_lines_in_batch(
    docs: DataFrame, runs: SortedRuns, batch_id: int, min_chars: int = 20
) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` for lines that also occur in an earlier batch or under a larger id in this one.

    Use this for incremental deduplication, for example from ``foreachBatch``: earlier texts are not read again.
    """
    lines = store(_hash_lines(dedup_by_doc_id(docs), min_chars))
    return _ingest_and_find_duplicates(lines, runs, batch_id).select(
        "doc_id", "line_no"
    )


def find_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for the lines to drop from a full corpus.

    A key of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the largest ``doc_id``. Duplicates within a document, or in rows sharing a ``doc_id``, count once.
    """
    spark = docs.sparkSession
    docs = dedup_by_doc_id(docs)
    lines = store(
        _hash_lines(docs, min_chars).withColumn(
            "batch", _batch_by_descending_id(docs, batches)
        ),
        "batch",
    )
    runs = SortedRuns(
        spark, scratch_folder(spark, "lines"), get_shuffle_partitions(spark)
    )
    batch_duplicates = [
        _ingest_and_find_duplicates(
            lines.where(F.col("batch") == batch_id), runs, batch_id
        )
        for batch_id in range(batches)
    ]
    duplicates = store(reduce(DataFrame.union, batch_duplicates).drop("batch"))
    doc_freqs = duplicates.groupBy("line_hash").agg(
        (F.count_distinct("doc_id") + 1).alias("n_documents")
    )
    frequent_keys = store(doc_freqs.where(F.col("n_documents") >= min_documents))
    return salted_join(
        duplicates, frequent_keys, "line_hash", "n_documents", how="left_semi"
    ).select("doc_id", "line_no")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines from their documents. A document with no remaining lines is kept with empty text.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and the input row as the struct ``document``.
    """
    dropped_by_doc = lines.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("dropped")
    )
    rows = dedup_by_doc_id(docs).select(F.struct("*").alias("document"))
    joined = rows.join(
        no_broadcast(dropped_by_doc),
        F.col("document.doc_id") == F.col("doc_id"),
        "left",
    ).select(
        "document",
        F.coalesce("dropped", F.array()).alias("dropped"),
        F.split(
            F.coalesce(F.col("document.text").cast("string"), F.lit("")), "\n"
        ).alias("lines"),
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return joined.select(
        F.col("document.doc_id").cast("bigint").alias("doc_id"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
        ).alias("kept_text"),
        "document",
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines``, updating ``n_chars`` (if present) for modified texts."""
    cleaned = remove_lines(docs, find_repeated_lines(docs, min_chars, min_documents))
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_dropped") > 0, updated_doc).otherwise(F.col("document"))
    return cleaned.select(F.inline(F.array(document)))
