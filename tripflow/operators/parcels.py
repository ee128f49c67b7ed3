"""Shuffle wide rows as compressed Arrow batches, which are much smaller than the row format."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def rebalance_in_batches(df: DataFrame, column: str) -> DataFrame:
    """Rebalance rows by ``column``, sending each value to one partition, or to several if it is skewed.

    Rows that share a value within an Arrow batch are serialized together, so this works best when the input is
    already clustered by ``column``.
    """

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            keys = batch[column].dictionary_encode(null_encoding="encode")
            columns = [
                array.dictionary_encode() if pa.types.is_string(array.type) else array
                for array in batch.columns
            ]
            encoded = pa.record_batch(columns, batch.column_names)
            payloads = []
            for key_index in range(len(keys.dictionary)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
                    writer.write_batch(
                        encoded.filter(pc.equal(keys.indices, key_index))
                    )
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.record_batch(
                {"value": keys.dictionary, "parcel": pa.array(payloads, pa.binary())}
            )

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            encoded = pa.ipc.open_stream(
                payload.as_py(), options=options
            ).read_next_batch()
            columns = [
                (
                    array.dictionary_decode()
                    if pa.types.is_dictionary(array.type)
                    else array
                )
                for array in encoded.columns
            ]
            yield pa.record_batch(columns, encoded.column_names)

    serialized = df.mapInArrow(
        serialize_batches, f"value {dict(df.dtypes)[column]}, parcel binary"
    )
    return serialized.hint("rebalance", "value").mapInArrow(
        deserialize_batches, df.schema.toNullable()
    )
