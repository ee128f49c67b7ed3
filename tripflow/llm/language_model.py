"""Train a causal self-attention model on a full corpus and score documents with it.

Every training token is used exactly once. Training runs in a few rounds, each on a disjoint subset of the documents.
In each round, every task trains a model replica on one shard, and Spark averages the weights. Shards are derived
from document ids, so task retries and different input partitioning produce the same model.
"""

import copy
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.attention import Architecture, AttentionModel
from tripflow.llm.corpus import select_texts
from tripflow.llm.shuffles import store
from tripflow.llm.subwords import BATCH_BYTES, Subwords

# The document hash buckets (out of 16) and learning rate for each round. Replicas diverge most
# early in training, so the first round is the shortest.
_TRAINING_SCHEDULE = ((range(1), 0.02), (range(1, 4), 0.01), (range(4, 16), 0.005))


def encode_documents(
    docs: DataFrame, tokenizer: Subwords, fold_case: bool = False
) -> DataFrame:
    """Tokenize documents and materialize each ``doc_id`` with its packed ``subword_ids`` and ``n_subwords``.

    ``fold_case`` lowercases ASCII letters first. A null or empty text has no subwords; a duplicate id is stored once.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rechunk_batches(batches, BATCH_BYTES):
            ids, offsets = tokenizer.encode(
                pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
            )
            columns = [
                batch["doc_id"],
                arrays.to_binary_array(ids, offsets),
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "subword_ids", "n_subwords"])

    return store(
        select_texts(docs).mapInArrow(
            encode_batches, "doc_id bigint, subword_ids binary, n_subwords bigint"
        )
    )


def _unpack_subword_ids(packed: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.get_bytes_and_offsets(packed)
    id_dtype = np.min_scalar_type(end_id)
    return data.view(id_dtype), offsets // id_dtype.itemsize


def _subword_counts(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_subword_ids(batch["subword_ids"], end_id)[0],
                minlength=len(counts),
            )
            counts[end_id] += len(batch)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        encoded.mapInArrow(count_subwords, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), end_id + 1)


def _train_round(
    model: AttentionModel, encoded: DataFrame, learning_rate: float, shard_tokens: int
) -> AttentionModel:
    """Train one model replica per shard and return their average, weighted by token count."""
    n_tokens = encoded.agg(F.sum(F.col("n_subwords") + 1)).first()[0]
    if not n_tokens:
        return model

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = _unpack_subword_ids(
            shard.sort_by("doc_id")["subword_ids"].combine_chunks(), model.end_id
        )
        weights = model.trained_weights(ids, offsets, learning_rate).astype(np.float64)
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "part": weights * (len(ids) + len(shard)) / n_tokens,
            }
        )

    shards = encoded.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(n_tokens / shard_tokens)))
    )
    scaled_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "place bigint, part double"
    )
    averaged = (
        scaled_weights.groupBy("place")
        .agg(F.sum("part").cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    trained_model = copy.copy(model)
    trained_model.weights = averaged["weight"].to_numpy()
    return trained_model


def train_language_model(
    encoded: DataFrame,
    tokenizer: Subwords,
    architecture: Architecture = Architecture(),
    shard_tokens: int = 1_500_000,
) -> AttentionModel:
    """Train a model on the output of ``encode_documents``. Empty input gives a uniform distribution over subwords."""
    model = AttentionModel(
        _subword_counts(encoded, tokenizer.end_id), tokenizer.opens_word, architecture
    )
    bucket_id = F.pmod(F.hash("doc_id"), F.lit(16))
    for buckets, learning_rate in _TRAINING_SCHEDULE:
        model = _train_round(
            model,
            encoded.where(bucket_id.between(buckets[0], buckets[-1])),
            learning_rate,
            shard_tokens,
        )
    return model


def score_documents(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, ``n_subwords`` and per-token ``perplexity``.

    The score is the log10 probability of the full text, including the end-of-sequence token. A null or empty
    text is scored on the end-of-sequence token alone.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_text_bytes(batch["subword_ids"]):
                scores = model.log10_probabilities(
                    *_unpack_subword_ids(batch["subword_ids"][chunk], model.end_id)
                )
                yield batch[chunk].select(["doc_id", "n_subwords"]).append_column(
                    "score", pa.array(scores)
                )

    scored = encoded.mapInArrow(
        score_batches, "doc_id bigint, n_subwords bigint, score double"
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / (F.col("n_subwords") + 1))
    )
