"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical k-means
fits several centroids per language to cover its short, long and atypical texts. A prediction is
rejected if its cosine similarity is below a threshold derived from that language's training texts.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, SparseRows, chunks, map_texts
from airledger.llm.columns import text_or_empty
from airledger.scratch import materialize

UNDETERMINED = "und"
FEATURE_BITS = 15

_CHAR_CLASSES = {"M": 1, "L": 2}
_SPACE = ord(" ")
# The odd multiplier of the 32-bit rolling hash: 2**32 divided by the golden ratio.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_STEPS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `centroids` has one column per entry in `languages`. `floors` holds the minimum accepted cosine
    similarity for each centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray


def _count_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's n-gram counts (letters and marks only) and whether it contains a letter."""
    lowered = pc.utf8_lower(texts)
    joined = "".join(f" {text} " for text in lowered.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(lowered).to_numpy() + 2
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    class_lookup[alphabet] = [
        _CHAR_CLASSES.get(unicodedata.category(chr(p))[0], 0) for p in alphabet.tolist()
    ]
    char_classes = class_lookup.take(code_points)
    has_letter = (
        np.maximum.reduceat(char_classes, np.cumsum(sizes) - sizes)
        == _CHAR_CLASSES["L"]
    )

    in_word = char_classes > 0
    code_points = np.where(in_word, code_points, np.uint32(_SPACE))
    char_row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    # An n-gram may begin or end with a space, but has none inside, so it never spans two texts.
    hashes = np.zeros(len(code_points), np.uint32)
    row_ids = []
    features = []
    for n, valid in enumerate([in_word, in_word[:-1] | in_word[1:], in_word[1:-1]]):
        hashes = (hashes[: len(valid)] + code_points[n:]) * _ROLLING_HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(16)
        row_ids.append(char_row_ids[: len(valid)][valid])
        features.append(
            hashes[valid] * _ROLLING_HASH_MULTIPLIER >> np.uint32(32 - FEATURE_BITS)
        )
    row_ids = np.concatenate(row_ids)
    features = np.concatenate(features)
    return SparseRows.of_counts(row_ids, features, len(texts), FEATURE_BITS), has_letter


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    counts, has_letter = _count_ngrams(texts)
    return (
        counts.unit_length((1 + np.log(counts.values)) * idf[counts.features]),
        has_letter,
    )


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Compute each feature's IDF over `texts`. Each task emits one partial count per feature."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        total = np.zeros(2**FEATURE_BITS, np.int64)
        for chunk in chunks(batches):
            total += np.bincount(
                _count_ngrams(chunk["text"])[0].features, minlength=len(total)
            )
        seen = np.flatnonzero(total)
        yield pa.record_batch({"feature": seen, "n": total[seen]})

    counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n bigint"
    )
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequency = np.zeros(2**FEATURE_BITS)
    doc_frequency[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequency))).astype(np.float32)


def _spherical_kmeans(rows: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` unit centroids as columns, and each row's highest cosine similarity."""
    sizes = np.diff(rows.offsets)
    # Initialize clusters by text length, the main source of variation within a language.
    assignments = np.argsort(np.argsort(sizes, kind="stable")) * k // len(sizes)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros((k, 2**FEATURE_BITS), np.float32)
        for cluster, (features, values) in zip(assignments, rows):
            sums[cluster, features] += values
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.ascontiguousarray((sums[norms > 0] / norms[norms > 0, None]).T)
        cosines = rows.dot(centroids)
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


def _sample_per_language(
    texts: DataFrame, language_stats: list[Row], sample_size: int
) -> DataFrame:
    """Sample about `sample_size` distinct texts per language, taking the smallest `draw` hashes."""
    hash_cutoffs = {
        row.lang: max(
            row.least,
            min(sample_size * 2**64 // max(row.distinct, 1), 2**64 - 1) - 2**63,
        )
        for row in language_stats
    }
    cutoff_map = F.create_map(
        *(F.lit(part) for pair in hash_cutoffs.items() for part in pair)
    )
    return texts.filter(F.col("draw") <= cutoff_map[F.col("lang")])


def fit_languages(
    labelled: DataFrame,
    centroids: int = 4,
    sample: int = 1000,
    reject_below: float = 0.6,
    max_languages: int = 1024,
) -> LanguageModel:
    """Fit a classifier on the rows with a non-null `lang` and at least one letter in `text`.

    The IDF is computed over all these rows. Each language's `centroids` are fitted on at most
    `sample` distinct texts, sampled by hash. Its rejection threshold is `reject_below` times the
    first percentile of those texts' cosine similarities to their nearest centroid.

    Each centroid takes 128 KB, and all are broadcast to every executor. More than `max_languages`
    distinct values raise ValueError, so that a wrong `lang` column cannot yield an unbounded model.
    """
    texts = labelled.select("lang", text_or_empty().alias("text"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    language_stats = texts.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.approx_count_distinct("draw").alias("distinct"),
        F.min("draw").alias("least"),
    )
    language_stats = language_stats.limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: raise max_languages to fit them"
        )
    if not language_stats:
        empty = np.zeros((2**FEATURE_BITS, 0), np.float32)
        return LanguageModel(
            np.ones(2**FEATURE_BITS, np.float32), empty, (), np.zeros(0)
        )
    idf = _compute_idf(texts, sum(row.n for row in language_stats))

    vectors = map_texts(
        _sample_per_language(texts, language_stats, sample),
        lambda chunk: _compute_tfidf_vectors(chunk, idf)[0].to_arrow(),
        "features array<int>, weights array<float>",
        keep=["lang", "draw"],
    )

    def fit_centroids(table: pa.Table) -> pa.Table:
        batch = table.sort_by("draw").slice(0, sample).combine_chunks().to_batches()[0]
        rows = SparseRows.from_arrow(batch["features"], batch["weights"])
        lang_centroids, cosines = _spherical_kmeans(rows, centroids)
        threshold = reject_below * np.quantile(cosines, 0.01)
        return pa.table(
            {
                "lang": batch["lang"][:1],
                "floor": [threshold],
                "found": [lang_centroids.T.tobytes()],
            }
        )

    unique_vectors = materialize(vectors).dropDuplicates(["lang", "draw"])
    schema = "lang string, floor double, found binary"
    fitted = unique_vectors.groupBy("lang").applyInArrow(fit_centroids, schema)
    centroid_records = [
        (lang, threshold, centroid)
        for lang, threshold, centroid_bytes in sorted(map(tuple, fitted.collect()))
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(
            -1, 2**FEATURE_BITS
        )
    ]
    languages, thresholds, centroid_vectors = zip(*centroid_records)
    return LanguageModel(
        idf, np.column_stack(centroid_vectors), languages, np.array(thresholds)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `lang_pred`, its cosine `score` and `rejected` to the `keep` columns (default: all).

    Each text is classified independently, in one pass without a shuffle, so duplicate rows get the
    same result. Ties are broken by language name. A rejected text keeps its nearest language, so
    the caller can decide whether to use it. A text that is null or has no letter is `und`, scores 0
    and is rejected, as is every text if the model had no training data. Empty input returns no
    rows. Even a very long text gets a single language, based on all its n-grams.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    thresholds = np.append(model.floors, np.inf)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids)
    )

    def predict(texts: pa.Array) -> list:
        idf, centroids = broadcast_model.value
        vectors, has_letter = _compute_tfidf_vectors(texts, idf)
        cosines = np.column_stack([vectors.dot(centroids), np.zeros(len(texts))])
        nearest = np.where(has_letter, cosines.argmax(axis=1), len(labels) - 1)
        score = cosines[np.arange(len(texts)), nearest].clip(0, 1)
        return [labels[nearest], score, score < thresholds[nearest]]

    return map_texts(
        documents, predict, "lang_pred string, score double, rejected boolean", keep
    )
