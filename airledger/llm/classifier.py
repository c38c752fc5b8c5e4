"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., Ad click prediction: a view from the trenches, 2013. Tasks
train on shards of the examples and their states are averaged after each round.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    ROLLING_HASH_MULTIPLIER,
    SparseRows,
    Words,
    hash_strings,
    map_texts,
    splitmix64,
    ngram_hashes,
    duplicate_mask,
)
from airledger.scratch import materialize_with_metrics

FEATURE_BITS = 18

_BIAS_INDEX = 2**FEATURE_BITS
# Value of the bias feature, on roughly the same scale as a common word's.
_BIAS_VALUE = 0.1
_SHARD_EXAMPLES = 2500
# Word shapes collapse each run of uppercase letters, other letters or digits to one character.
_WORD_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[^\P{L}\p{Lu}]+", "a"), (r"\p{N}+", "0"))


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL learning rate (`alpha`, `beta`), regularisation and training limits.

    At most `max_examples` labelled rows are used, sampled by the hash of their id. Training runs
    for `mixes` rounds, each making `passes` passes over every shard and averaging their states.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    max_examples: int = 20_000
    mixes: int = 2
    passes: int = 3


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return a unit vector of hashed word and word-shape unigrams and bigrams for each text.

    A shape encodes a word's case, digits and punctuation, and whether it ends a bigram seen earlier
    in the text. Shapes let capitalisation, symbols and repetition generalise to unseen words.
    """
    words = Words.of(texts)
    unigrams = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = splitmix64(hash_strings(shapes.dictionary))[
        shapes.indices.to_numpy()
    ][words.codes]
    bigrams, starts = ngram_hashes(unigrams, words.owner, 2)
    shape_hashes[
        starts[duplicate_mask(bigrams + splitmix64(words.owner[starts]))] + 1
    ] += ROLLING_HASH_MULTIPLIER

    hashes = np.concatenate(
        [unigrams, bigrams, shape_hashes, ngram_hashes(shape_hashes, words.owner, 2)[0]]
    )
    features = hashes * ROLLING_HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
    row_indices = np.tile(np.concatenate([words.owner, words.owner[starts]]), 2)
    counts = SparseRows.of_counts(row_indices, features, len(texts), FEATURE_BITS)
    return counts.unit_length(np.sqrt(counts.values))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss; L1 keeps them sparse."""
    thresholded = z.clip(-config.l1, config.l1) - z
    return thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _train_shard(
    state: np.ndarray, config: TrainingConfig, examples: pa.Table
) -> pa.Table:
    """Run FTRL over one shard starting from `state` (rows z and n), and return the new state."""
    z, n = state.copy()
    batch = examples.sort_by("draw").combine_chunks().to_batches()[0]
    rows = SparseRows.from_arrow(batch["features"], batch["values"])
    for _ in range(config.passes):
        for (features, values), label in zip(rows, batch["label"].to_pylist()):
            features = np.append(features, _BIAS_INDEX)
            values = np.append(values, _BIAS_VALUE)
            old_n = n[features]
            weights = _compute_ftrl_weights(z[features], old_n, config)
            gradient = (_sigmoid(values @ weights) - label) * values
            n[features] = new_n = old_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
            )
    state = np.stack([z, n]).astype(np.float32).tobytes()
    return pa.table({"shard": batch["shard"][:1], "state": [state]})


def _train_and_average_shards(
    examples: DataFrame, n_shards: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard starting from `state` and return the mean of the resulting states."""
    shards = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards))).groupBy(
        "shard"
    )
    trained = shards.applyInArrow(
        lambda rows: _train_shard(state, config, rows), "shard bigint, state binary"
    )
    states = [np.frombuffer(row.state, np.float32) for row in sorted(trained.collect())]
    return np.mean(states, axis=0, dtype=np.float64).reshape(state.shape)


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on `labels` (`doc_id`, and `label` 0 or 1) and return the weights, with the bias last.

    Labels that are null, out of range or have no matching document are ignored. Multiple labels for
    one document are averaged. With no labels, all weights are 0, so every score is 0.5.
    """
    valid_labels = labels.filter(
        F.col("label").between(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    hashed_labels = valid_labels.withColumn("draw", F.xxhash64("doc_id"))
    sample = hashed_labels.orderBy("draw").limit(config.max_examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = map_texts(
        texts,
        lambda chunk: _extract_features(chunk).to_arrow(),
        "features array<int>, values array<float>",
        keep=["draw", "label"],
    )
    examples, metrics = materialize_with_metrics(examples)
    n_shards = math.ceil(min(metrics["rows"], config.max_examples) / _SHARD_EXAMPLES)

    state = np.zeros((2, _BIAS_INDEX + 1))
    for _ in range(config.mixes if n_shards else 0):
        state = _train_and_average_shards(examples, n_shards, state, config)
    weights = _compute_ftrl_weights(*state, config)
    weights[_BIAS_INDEX] *= _BIAS_VALUE
    return weights.astype(np.float32)


def score_quality(
    documents: DataFrame, weights: np.ndarray, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `score`, the probability of label 1, to the `keep` columns (default: all); no shuffle.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    has no features and is scored by the bias alone. Long texts are not truncated, and their feature
    vectors are normalised to unit length like any other. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        return [_sigmoid(_extract_features(texts).dot(weights) + weights[_BIAS_INDEX])]

    return map_texts(documents, score_batch, "score double", keep)
