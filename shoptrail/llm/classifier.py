"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al. (2013). Training runs on shards of the examples in parallel,
and their optimizer states are averaged after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from shoptrail.llm.text import iter_text_bytes, mix64, hash_shingles
from shoptrail.workspace import materialize

# Word shapes map runs of lowercase or non-ASCII letters to "a", uppercase to "A" and digits to "9".
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_SHAPE_TABLE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("9")

_REPEATED_WORD_MARKER = 1
_BIAS, _NO_WORDS, _RESERVED = 0, 1, 2
_FEATURE_DTYPE = np.dtype([("index", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for feature hashing, sampling, and FTRL learning rates and regularization.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    """

    max_examples: int = 30_000
    ngram: int = 2
    feature_bits: int = 18
    passes: int = 4
    shards: int = 8
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01


def features(text: bytes, ngram: int, feature_bits: int) -> np.ndarray:
    """Build a sparse vector of hashed word and word-shape n-grams, plus a bias term.

    Word shapes help the model generalize to unseen words. A word that repeats the previous word
    gets a dedicated shape. Values are square roots of relative term frequencies, so the score does
    not scale with text length.
    """
    word_hashes = hash_shingles(text.split(), 1)
    if not len(word_hashes):
        return np.array([(_BIAS, 1), (_NO_WORDS, 1)], _FEATURE_DTYPE)
    byte_classes = _BYTE_SHAPE_TABLE[np.frombuffer(text, np.uint8)]
    collapsed_classes = byte_classes[
        np.append(True, byte_classes[1:] != byte_classes[:-1])
    ]
    shape_hashes = ~hash_shingles(collapsed_classes.tobytes().split(), 1)
    shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_MARKER

    ngrams = [tokens := np.stack([word_hashes, shape_hashes])]
    for offset in range(1, ngram):
        ngrams.append(mix64(ngrams[-1][:, :-1]) + tokens[:, offset:])
    hashes = np.hstack(ngrams).ravel() % ((1 << feature_bits) - _RESERVED) + _RESERVED
    indices, counts = np.unique(hashes.astype(np.int32), return_counts=True)
    vector = np.empty(len(indices) + 1, _FEATURE_DTYPE)
    vector[0] = _BIAS, 1
    vector["index"][1:], vector["value"][1:] = indices, np.sqrt(
        counts / len(word_hashes)
    )
    return vector


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_ftrl_weights(state: np.ndarray, settings: TrainingSettings) -> np.ndarray:
    """Compute FTRL weights from the accumulated adjusted gradients (z) and squared gradients (n)."""
    z, n = state
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded_z / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def apply_ftrl_update(
    state: np.ndarray, vector: np.ndarray, label: float, settings: TrainingSettings
) -> None:
    """Update ``state`` in place with one training example."""
    indices = vector["index"].astype(np.intp)
    values = vector["value"].astype(float)
    z, n = active_state = state.take(indices, axis=1)
    weights = _compute_ftrl_weights(active_state, settings)
    gradient = (_sigmoid(weights @ values) - label) * values
    updated_n = n + gradient**2
    sigma = (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha
    state[0][indices] = z + gradient - sigma * weights
    state[1][indices] = updated_n


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per hashed feature, for n-grams up to ``ngram``."""

    weights: np.ndarray
    ngram: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone. Null is scored as empty."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        ngram = self.ngram
        feature_bits = len(self.weights).bit_length() - 1

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            vectors = (
                features(text, ngram, feature_bits) for text in iter_text_bytes(texts)
            )
            margins = (
                broadcast_weights.value[vector["index"]] @ vector["value"]
                for vector in vectors
            )
            return pa.array(_sigmoid(np.fromiter(margins, float)))

        return quality_score(text)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving duplicates."""
        return docs.filter(self.score(docs.sparkSession, col("text")) >= threshold)


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a model to predict the 0/1 ``label`` from ``text``, joining the inputs on ``doc_id``.

    Null ids and labels are ignored, multiple labels for a document are averaged, and documents are
    deduplicated. With no training examples, every text scores 0.5. The model is independent of
    input partitioning.
    """
    examples = materialize(_build_training_examples(docs, labels, settings))
    state = np.zeros((2, 1 << settings.feature_bits))
    for _ in range(settings.passes):
        state = _train_epoch(examples, state, settings)
    return QualityModel(_compute_ftrl_weights(state, settings), settings.ngram)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample and vectorize labelled documents, with one hash-ordered partition per shard."""

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (
            features(text, settings.ngram, settings.feature_bits)
            for text in iter_text_bytes(texts)
        )
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())

    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id", "semi")
        .orderBy(id_hash, "doc_id")
        .limit(settings.max_examples)
    )
    shard_id = pmod(id_hash, lit(settings.shards)).cast("int")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartitionById(settings.shards, shard_id)
        .sortWithinPartitions(id_hash, "doc_id")
        .select(vectorize("text").alias("vector"), "label")
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Train each shard from ``state`` and average the results, weighted by example count."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        num_examples = 0
        for batch in batches:
            for vector, label in zip(batch["vector"], batch["label"].to_pylist()):
                apply_ftrl_update(
                    local_state,
                    np.frombuffer(vector.as_buffer(), _FEATURE_DTYPE),
                    label,
                    settings,
                )
            num_examples += len(batch)
        if num_examples:
            yield pa.record_batch(
                {"state": [local_state.astype("<f4").tobytes()], "seen": [num_examples]}
            )

    results = examples.mapInArrow(train_shard, "state binary, seen long").collect()
    broadcast_state.unpersist()
    if not results:
        return state
    weighted_sum = sum(
        np.frombuffer(row.state, "<f4").astype(float) * row.seen for row in results
    )
    return weighted_sum.reshape(state.shape) / sum(row.seen for row in results)
