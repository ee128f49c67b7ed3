"""Finding, listing and masking spans of text with built-in functions only.

A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points from 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """A Java regular expression that proposes spans of one kind.

    A match that meets ``certain``, an SQL condition on ``value``, is a finding without further evidence.
    Expressions use possessive loops and look-behinds, so that very long runs take linear time and no stack.
    """

    kind: str
    regex: str
    certain: str = "false"


def _extract_matches(number: int, pattern: Pattern, context_chars: int) -> Column:
    values = F.regexp_extract_all("text", F.lit(pattern.regex), 0)

    def described(gap: Column, value: Column) -> Column:
        return F.struct(
            F.lit(number).alias("pattern"),
            value.alias("value"),
            F.length(gap).alias("gap_chars"),
            F.right(gap, F.lit(context_chars)).alias("gap_tail"),
            F.left(gap, F.lit(context_chars)).alias("gap_head"),
        )

    # There is one gap more than there are values, so the last element has a null value.
    found = F.zip_with(F.split("text", pattern.regex), values, described)
    return F.when(F.col("text").rlike(pattern.regex), found).otherwise(F.array())


def find_spans(
    texts: DataFrame, patterns: Sequence[Pattern], context_chars: int = 0
) -> DataFrame:
    """One row for each leftmost, non-overlapping match of each pattern, with the other columns of its text.

    Adds the number of the ``pattern``, ``kind``, ``value``, ``start``, ``end``, ``certain``, and the text
    ``before`` and ``after`` it as far as the pattern's next match. Positions are running sums of the lengths of
    matches and gaps, so texts are never shuffled and a window sees the matches of one document.
    """
    others = [name for name in texts.columns if name != "text"]
    matches = F.concat(
        *(
            _extract_matches(number, pattern, context_chars)
            for number, pattern in enumerate(patterns)
        )
    )
    in_order = Window.partitionBy("doc_id", "pattern").orderBy("place")
    located = (
        texts.select(*others, F.posexplode_outer(matches).alias("place", "match"))
        .where(F.col("place").isNotNull())
        .select(*others, "place", "match.*")
        .withColumn("end", F.sum(F.col("gap_chars") + F.length("value")).over(in_order))
        .withColumn("after", F.lead("gap_head").over(in_order))
        .where(F.col("value").isNotNull())
    )
    conditions = " ".join(
        f"WHEN {number} THEN {pattern.certain}"
        for number, pattern in enumerate(patterns)
    )
    return located.select(
        *others,
        "pattern",
        F.lit([pattern.kind for pattern in patterns])[F.col("pattern")].alias("kind"),
        "value",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        F.expr(f"coalesce(CASE pattern {conditions} END, false)").alias("certain"),
        F.col("gap_tail").alias("before"),
        "after",
    )


def group_spans_by_document(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str], *details: str
) -> DataFrame:
    """Each ``doc_id`` once, with its ``spans`` by start and then in the order of ``kinds``, other kinds last."""
    rank = -F.array_position(F.lit(list(reversed(kinds))), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "certain", *details)
    listed = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    ids = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).dropna().distinct()
    )
    return ids.join(listed, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def max_preceding_span_end() -> Column:
    """The furthest ``end`` among the spans of a document that start earlier, or as early and are no shorter."""
    in_order = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), F.desc("certain"), "pattern"
    )
    return F.coalesce(
        F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def redact(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each span replaced by ``[KIND]``. Overlapping spans get the mark of the first."""
    cuts = spans.withColumn("resume", max_preceding_span_end()).groupBy("doc_id")
    opening = F.when(
        F.col("start") >= F.col("resume"), F.struct("start", "resume", "kind")
    )
    listed = cuts.agg(
        F.sort_array(F.collect_list(opening)).alias("cuts"),
        F.max("end").alias("last_end"),
    )

    def kept_and_mark(cut: Column) -> Column:
        kept = F.substr("text", cut["resume"] + 1, cut["start"] - cut["resume"])
        return F.concat(kept, F.lit("["), F.upper(cut["kind"]), F.lit("]"))

    masked = F.concat(
        F.array_join(F.transform("cuts", kept_and_mark), ""),
        F.substr("text", F.col("last_end") + 1),
    )
    return (
        texts.select("doc_id", "text")
        .join(listed, "doc_id", "left")
        .select("doc_id", F.coalesce(masked, "text").alias("text"))
    )
