"""Corpus tables and helpers that normalize documents for downstream operators."""

import string
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.session import configure, tune_shuffle_partitions

WHITE_SPACE = " \t\n\x0b\x0c\r"


class Corpus:
    """The text tables in a folder, each stored as ``<name>.parquet``.

    Creating an instance tunes the Spark session: it reduces batch sizes to accommodate long texts and scales the
    number of shuffle partitions to the input size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1024")
        tune_shuffle_partitions(
            spark, folders.total_bytes(spark, f"{folder}/documents.parquet")
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.spark.read.parquet(f"{self.folder}/documents.parquet")

    @cached_property
    def labels(self) -> DataFrame:
        """Binary ``quality`` labels (0 or 1) for a subset of documents, keyed by ``doc_id``."""
        return self.spark.read.parquet(f"{self.folder}/labels.parquet")

    @cached_property
    def benchmark(self) -> DataFrame:
        """The ``item_id`` and ``text`` of the evaluation items that training data must not contain."""
        return self.spark.read.parquet(f"{self.folder}/benchmark.parquet")


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preserving all columns.

    The ids are checked for uniqueness first, so texts are only shuffled if there are duplicates.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if (
        valid_docs.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .isEmpty()
    ):
        return valid_docs
    rows = valid_docs.select(F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc_nulls_last("row.text"), F.to_json("row")
    )
    return (
        rows.withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
        .select("row.*")
    )


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Deduplicate by id and select a non-null ``doc_id`` and ``text``, plus any extra columns."""
    return dedup_by_doc_id(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of the ``doc_id`` string modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
