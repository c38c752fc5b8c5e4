"""Vectorized text processing on executors with NumPy: chunking, tokenization and n-gram hashing."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.functions.text import column
from airledger.llm.columns import columns_except, text_or_empty
from airledger.session import setting

Batches = Iterator[pa.RecordBatch]

# To bound memory, a task processes about this much text at a time, or a single longer document.
CHUNK_BYTES = 2**20
_ROW_BYTES = 64
# Just under the largest buffer that Arrow pools in the JVM.
_SMALL_BATCH_BYTES = 3_500_000

# Odd multiplier for the rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few megabytes instead of the default 64 MB.

    Several copies of each batch are held in memory, off-heap and in the Python worker.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _SMALL_BATCH_BYTES
    )


def _release_freed_memory() -> None:
    """Release memory cached by the Arrow and NumPy allocators, as neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of `text`.

    Workers are reused across operators, so unused memory is released before and after.
    """
    _release_freed_memory()
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
        for start, end in pairwise([*find_run_starts(chunk_ids).tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    _release_freed_memory()


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to chunks of text and append its results as the columns in `added_ddl`.

    `keep` lists the input columns to retain, by default all. Only those make the round trip through
    Python, so specify it when the text isn't needed downstream.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    non_conflicting = columns_except(documents, added_schema.names)
    passthrough_names = (
        non_conflicting
        if keep is None
        else [name for name in keep if name in non_conflicting]
    )
    passthrough_cols = [
        column(name).alias(f"kept{i}") for i, name in enumerate(passthrough_names)
    ]
    input_df = documents.select(*passthrough_cols, text_or_empty().alias("text"))
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    output_names = schema.names

    def process_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk["text"]), arrow_types)
            ]
            yield pa.record_batch([*chunk.columns[:-1], *added_arrays], output_names)

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_names, *added_schema.names
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a value after its first."""
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    if len(values):
        is_duplicate[np.minimum.reduceat(order, find_run_starts(values[order]))] = False
    return is_duplicate


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(
    hashes: np.ndarray, doc_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash and start index of each n-gram that lies within one document."""
    n_windows = max(len(hashes) - n + 1, 0)
    rolling_hashes = hashes[:n_windows].copy()
    for offset in range(1, n):
        rolling_hashes *= ROLLING_HASH_MULTIPLIER
        rolling_hashes += hashes[offset : offset + n_windows]
    starts = np.flatnonzero(doc_indices[:n_windows] == doc_indices[n - 1 :])
    return rolling_hashes[starts], starts


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace.

    Word `i` is `vocabulary[codes[i]]` and belongs to text `owner[i]`, so anything that depends only
    on the word itself is computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
    ) -> "Words":
        """Tokenize `texts`, applying `normalize` if given and dropping words that end up empty."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = normalize(encoded.dictionary) if normalize else encoded.dictionary
        codes = encoded.indices.to_numpy()
        doc_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(word_lists.offsets)
        )
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(vocabulary, codes[is_nonempty], doc_indices[is_nonempty], len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def offsets(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.owner, np.arange(self.n_texts + 1, dtype=np.int32))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer `values` for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets()]
        )


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row `r` holds `values[offsets[r]:offsets[r + 1]]` at those `features`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls,
        row_indices: np.ndarray,
        features: np.ndarray,
        n_rows: int,
        feature_bits: int,
    ) -> "SparseRows":
        """Count feature occurrences per row. Feature indices must be below `2**feature_bits`."""
        dtype = np.uint32 if (n_rows + 1) << feature_bits <= 2**32 else np.uint64
        packed_keys, counts = unique_with_counts(
            row_indices.astype(dtype) << dtype(feature_bits) | features.astype(dtype)
        )
        offsets = np.searchsorted(
            packed_keys, np.arange(n_rows + 1, dtype=dtype) << dtype(feature_bits)
        )
        features = (packed_keys & dtype(2**feature_bits - 1)).astype(np.int32)
        return cls(offsets, features, counts.astype(np.float32))

    @classmethod
    def from_arrow(cls, features: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        offsets = features.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> tuple[pa.ListArray, pa.ListArray]:
        offsets = pa.array(self.offsets, pa.int32())
        return tuple(
            pa.ListArray.from_arrays(offsets, x) for x in (self.features, self.values)
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.offsets.tolist()):
            yield self.features[start:end], self.values[start:end]

    def unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return the positive `values` with the same sparsity pattern, L2-normalized per row."""
        row_sizes = np.diff(self.offsets)
        nonempty_rows = np.flatnonzero(row_sizes)
        norms = np.sqrt(
            np.add.reduceat(
                values * values, self.offsets[nonempty_rows], dtype=np.float64
            )
        )
        normalized = values / np.repeat(norms, row_sizes[nonempty_rows])
        return SparseRows(self.offsets, self.features, normalized.astype(np.float32))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix that has one row per feature."""
        products = np.zeros((len(self.offsets) - 1, *weights.shape[1:]))
        for row_index, (features, values) in enumerate(self):
            products[row_index] = values @ weights.take(features, axis=0)
        return products
