"""Predefined queries over a corpus folder. Each runs one operator on all documents and returns per-document results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.corpus import Corpus, in_fold, select_texts
from tripflow.llm.decontamination import find_leaks
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.jaccard_join import jaccard_classes
from tripflow.llm.language_model import (
    encode_documents,
    score_documents,
    train_language_model,
)
from tripflow.llm.line_dedup import find_repeated_lines, remove_lines
from tripflow.llm.packing import pack_documents
from tripflow.llm.personal_data import find_personal_data
from tripflow.llm.personal_formats import fit_default_model
from tripflow.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tripflow.llm.secret_scan import find_secrets
from tripflow.llm.spans import group_spans_by_document
from tripflow.llm.substring_dedup import remove_repeated_passages
from tripflow.llm.subwords import Subwords
from tripflow.llm.word_model import count_words, unigram_scores

QUALITY_THRESHOLD = 0.7


def _is_quality_holdout() -> Column:
    return in_fold(2, 4)


def _is_language_holdout() -> Column:
    return in_fold(2, 7)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _span_summary(kinds: Sequence[str]) -> list[Column]:
    """Build summary columns: per-kind counts and a SHA-256 of the ``certain`` spans, plus all spans as a string."""
    certain_spans = F.filter("spans", lambda span: span.certain)
    counts = [_count_spans(certain_spans, "kind", kind) for kind in kinds]
    return [
        *counts,
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    ]


def fit_corpus_quality_model(corpus: Corpus) -> QualityModel:
    """Fit a quality model on the corpus labels, excluding the 25% holdout fold."""
    labels = corpus.labels.where(~_is_quality_holdout()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(corpus.documents, labels)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    corpus = Corpus(spark, folder)
    leaks = find_leaks(corpus.documents, corpus.benchmark).groupBy("doc_id")
    leak_summary = leaks.agg(
        F.count("*").alias("n_leaks"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        select_texts(corpus.documents)
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_leaks").isNotNull().alias("contaminated"),
            F.coalesce("n_leaks", F.lit(0)).alias("n_leaks"),
            F.coalesce(F.array_join("item_ids", ","), F.lit("")).alias("items"),
        )
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that also appear in an earlier document."""
    cleaned = remove_repeated_passages(Corpus(spark, folder).documents)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_documents(Corpus(spark, folder).documents, Subwords())


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document, treating each source as an owner and each document as a repository."""
    docs = Corpus(spark, folder).documents
    kinds = ("assign", "access", "hex")
    findings = find_secrets(docs, repository="doc_id", owner="source")
    verdicts = [
        _count_spans(F.col("spans"), "verdict", name)
        for name in ("live", "shared", "example", "placeholder")
    ]
    return group_spans_by_document(docs, findings, kinds, "verdict").select(
        "doc_id", *_span_summary(kinds), *verdicts
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, including email and IP addresses, card numbers and phone numbers."""
    docs = Corpus(spark, folder).documents
    kinds = ("email", "ip", "card", "phone")
    findings = find_personal_data(docs, fit_default_model(spark))
    return group_spans_by_document(docs, findings, kinds).select(
        "doc_id", *_span_summary(kinds)
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    corpus = Corpus(spark, folder)
    scores = score_quality(corpus.documents, fit_corpus_quality_model(corpus))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after line deduplication. Lines in three or more documents are kept only in the last."""
    docs = Corpus(spark, folder).documents
    cleaned = remove_lines(docs, find_repeated_lines(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    return find_exact_duplicates(
        Corpus(spark, folder).documents, keep="largest", fold_case=True
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a unigram and a self-attention language model, both trained on six of seven folds."""
    docs = Corpus(spark, folder).documents
    tokenizer = Subwords()
    held_out = _is_language_holdout()
    encoded = encode_documents(docs, tokenizer, fold_case=True)
    scores = score_documents(
        encoded, train_language_model(encoded.where(~held_out), tokenizer)
    )
    baseline = unigram_scores(docs, count_words(docs.where(~held_out)))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_subwords",
            "perplexity",
        ),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_classes(Corpus(spark, folder).documents)
