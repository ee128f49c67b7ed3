"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the corpus directory, which provides the labels
and the benchmark. All stages except the last preserve the input columns. Every stage drops rows with a null
``doc_id``, deduplicates on ``doc_id``, and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow import folders
from tripflow.llm.corpus import Corpus
from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.jaccard_join import drop_near_duplicates
from tripflow.llm.line_dedup import drop_repeated_lines
from tripflow.llm.packing import assemble_sequences, pack_documents
from tripflow.llm.quality_classifier import drop_low_quality
from tripflow.llm.queries import QUALITY_THRESHOLD, fit_corpus_quality_model
from tripflow.llm.shuffles import store
from tripflow.llm.subwords import Subwords
from tripflow.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus quality classifier. Null or empty text scores the positive label rate."""
    return drop_low_quality(
        docs, fit_corpus_quality_model(Corpus(spark, sf_dir)), QUALITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one. Documents left empty are retained."""
    return drop_repeated_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are retained."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, one row per document chunk. Null or empty text yields one end token."""
    return pack_documents(docs, Subwords())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write each stage's output to ``output_dir/<stage name>`` and the packed token ids to ``output_dir/sequences``.

    Outputs become visible only when complete and are never overwritten, so rerunning resumes an interrupted run.
    """

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not folders.exists(spark, f"{output_dir}/{name}"):
            with scratch_scope(spark), folders.staging_folder(
                spark, output_dir
            ) as staging:
                compute().write.parquet(f"{output_dir}/{staging}/{name}")
                folders.move(
                    spark, f"{output_dir}/{staging}/{name}", f"{output_dir}/{name}"
                )
        return spark.read.parquet(f"{output_dir}/{name}")

    folders.require_disjoint_paths(spark, output=output_dir)
    results = [Corpus(spark, sf_dir).documents]
    for name, stage in STAGES:
        results.append(
            load_or_compute(name, partial(stage, spark, results[-1], sf_dir))
        )
    *_, clean_docs, placements = results
    load_or_compute(
        "sequences", partial(assemble_sequences, clean_docs, placements, Subwords())
    )
