"""A persistent log of micro-batch output, optimized for key lookups by later batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schema import Schema
from tripflow.sinks.partitioned import PartitionedTable
from tripflow.streaming.live_tables import PICKUP_MONTH

_FAN_IN = 4

# Batches are skewed toward one pickup month, so split its sort and write into tasks of this many shuffle bytes.
_TASK_BYTES = 16 * 1024 * 1024

# Cap the number of 64-bit words in the Bloom filter of a batch's keys, regardless of batch size. Pickup months
# map to segments round-robin, so the high-volume current month does not inflate false positives for late data.
_SEGMENTS = 8
_WORDS_PER_SEGMENT = 1 << 17


class BatchLog:
    """An append-only table partitioned by batch and pickup month. A replayed batch overwrites its own partitions.

    The ``key`` and ``remembered`` columns of every four batches are compacted into one run, every four runs
    into one run at the next level, and so on. A lookup therefore reads a logarithmic number of partitions. Runs
    rotate through four slots per level, and no batch overwrites a slot that it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        key: Sequence[str] = (),
        remembered: Sequence[str] = (),
    ):
        self.columns, self.key = tuple(schema), tuple(key)
        self._kept = (*key, *remembered, PICKUP_MONTH)
        batch_schema = {**schema, "batch_id": "bigint", PICKUP_MONTH: "int"}
        run_schema = {
            **{name: batch_schema[name] for name in self._kept},
            "slot": "int",
        }
        self.batches = PartitionedTable(
            spark,
            root,
            batch_schema,
            ("batch_id", PICKUP_MONTH),
            task_bytes=_TASK_BYTES,
        )
        self.runs = PartitionedTable(
            spark, f"{root}/_runs", run_schema, ("slot", PICKUP_MONTH), self.key
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and, if the log has a key, compact any full levels."""
        self.batches.replace(
            batch_df.withColumn("batch_id", F.lit(batch_id)), [batch_id]
        )
        level, count = 0, batch_id + 1
        while self.key and count % _FAN_IN == 0:
            full_level_df = self._level(level, range(count - _FAN_IN, count))
            level, count = level + 1, count // _FAN_IN
            slot = self._slot(level, count - 1)
            self.runs.replace(full_level_df.withColumn("slot", F.lit(slot)), [slot])

    @staticmethod
    def _slot(level: int, index: int) -> int:
        return level * _FAN_IN + index % _FAN_IN

    def _level(self, level: int, indices: range) -> DataFrame:
        df = (
            self.runs.read(self._slot(level, index) for index in indices)
            if level
            else self.batches.read(indices)
        )
        return df.select(*self._kept)

    def before(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches whose keys may be in ``batch_df``. False positives are possible.

        Only the batch's pickup months are read, and a Bloom filter is applied before any shuffle.
        """
        history_df = self._level(0, range(0))
        level = 0
        count = batch_id
        if not batch_id:
            return history_df
        while count:
            history_df = history_df.union(
                self._level(level, range(count - count % _FAN_IN, count))
            )
            level, count = level + 1, count // _FAN_IN

        key_hash = f"xxhash64({', '.join(self.key)})"
        word_index = F.pmod(PICKUP_MONTH, _SEGMENTS) * _WORDS_PER_SEGMENT + F.pmod(
            F.expr(key_hash), _WORDS_PER_SEGMENT
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (40, 48, 56)
            )
        )
        bloom_df = batch_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        may_match = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        months = [
            month for (month,) in batch_df.select(PICKUP_MONTH).distinct().collect()
        ]
        return history_df.where(F.col(PICKUP_MONTH).isin(months)).join(
            F.broadcast(bloom_df), may_match, "left_semi"
        )

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self.batches.read().select(*self.columns)
