"""Salting for matching trips to nearby events with a window function instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small, null_safe_join
from tripflow.scratch import materialize

ROWS_PER_SALT = 250_000


def union_with_salt(
    probes: DataFrame,
    events: DataFrame,
    bucket_columns: Sequence[str],
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Union probes and events, adding ``is_probe`` and a salt (``lane``) for windows partitioned by bucket and salt.

    A bucket with more than ``lane_rows`` probes is split across several salt values by hashing each
    probe, and its events are replicated for every salt value. The number of events per bucket must be
    bounded, for example to one per second.
    """
    skewed_buckets = (
        probes.groupBy(*bucket_columns)
        .agg(F.ceil(F.count("*") / lane_rows).alias("_lanes"))
        .where("_lanes > 1")
    )
    skewed_buckets = broadcast_if_small(materialize(skewed_buckets))
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_probes = null_safe_join(
        probes, skewed_buckets, bucket_columns, "left"
    ).withColumns(
        {
            "lane": F.pmod(F.xxhash64(*probes.columns), num_salts),
            "is_probe": F.lit(True),
        }
    )
    replicated_events = null_safe_join(
        events, skewed_buckets, bucket_columns, "left"
    ).withColumns(
        {
            "lane": F.explode(F.sequence(F.lit(0), num_salts - 1)),
            "is_probe": F.lit(False),
        }
    )
    return salted_probes.unionByName(replicated_events, allowMissingColumns=True).drop(
        "_lanes"
    )
