"""Explode, unpivot and repeat rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column


def explode_variants(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    variants: Iterable[Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Explode each row into one row per variant, in a single pass over the input.

    Each variant maps output columns to expressions. All variants must list the same columns in the same order.
    """
    structs = [
        F.struct(*(as_column(expr).alias(name) for name, expr in variant.items()))
        for variant in variants
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def aggregate_and_unpivot(
    df: DataFrame,
    group: Sequence[str],
    label_column: str,
    aggregates: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Aggregate by ``group`` and unpivot to one row per group and label, with the label in ``label_column``.

    ``aggregates`` maps each label to its own aggregate expressions, using the same output names for every label.
    All are computed in a single aggregation before unpivoting, so input rows are not replicated.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for label, exprs in aggregates.items()
    ]
    return (
        df.groupBy(*group)
        .agg(F.array(*structs).alias("_subjects"))
        .select(*group, F.inline("_subjects"))
    )


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Large counts are split into chunks and repartitioned across the cluster before they are exploded.
    """
    chunks = df.where(f"`{count_column}` > 0").selectExpr(
        "*", f"explode(sequence(0L, `{count_column}` - 1, {chunk}L)) AS _done"
    )
    # An explicit partition count prevents AQE from coalescing these few small rows into one partition.
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    exploded = repartitioned.selectExpr(
        "*",
        f"explode(sequence(1L, least(`{count_column}` - _done, {chunk}L))) AS _copy",
    )
    return exploded.drop(count_column, "_done", "_copy")
