"""Data quality gate that blocks publication of months that lose too many rows during curation."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import folders
from tripflow.plans.curate import write_clean
from tripflow.quality.accounting import row_counts
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import MONTH
from tripflow.scratch import materialize
from tripflow.session import run_concurrently
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.sources.trip_files import RawTripBatch

log = logging.getLogger(__name__)


def validate_and_publish(
    raw_trips: DataFrame,
    zones: DataFrame,
    published_table: PartitionedTable,
    held_table: PartitionedTable,
    max_loss: float = 0.15,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish clean trips for months with a row loss rate of at most ``max_loss``; write the rest to ``held_table``.

    All months are validated before any write, so rows that fail the gate never appear in ``published_table``.
    A previously published version of a failing month is retained. Passing months are removed from
    ``held_table``. Returns the validation results with ``published_rows`` counted from the published table.
    """
    folders.require_disjoint_paths(
        published_table.spark, published=published_table.root, held=held_table.root
    )
    results = materialize(
        row_counts(raw_trips, rules)
        .selectExpr(
            MONTH,
            "raw_rows",
            "clean_rows",
            "(raw_rows - clean_rows) / raw_rows AS loss_rate",
        )
        .withColumn("is_published", F.col("loss_rate") <= max_loss)
    )
    passed_by_month = dict(results.select(MONTH, "is_published").collect())
    passed_months = sorted(month for month in passed_by_month if passed_by_month[month])
    failed_months = sorted(passed_by_month.keys() - passed_months)
    if failed_months:
        log.warning("holding back months %s", failed_months)
    delivery = RawTripBatch(raw_trips, tuple(sorted(passed_by_month)))
    write_tasks = [
        partial(
            write_clean, delivery.only(passed_months), zones, published_table, rules
        ),
        partial(write_clean, delivery.only(failed_months), zones, held_table, rules),
    ]
    run_concurrently(published_table.spark, write_tasks)
    held_table.clear(passed_months)

    published_counts = (
        published_table.read(passed_by_month)
        .groupBy(MONTH)
        .agg(F.count("*").alias("published_rows"))
    )
    return results.join(published_counts, MONTH, "left").fillna({"published_rows": 0})
