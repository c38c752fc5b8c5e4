"""Word normalization, word surprisal and spaced seeds for approximate text matching.

A seed is a short word sequence selected by a mask such as `1101`, where 0 skips a word. Its hash
depends only on the selected words. So `1101` in a benchmark item matches `1101` in a text with one
substitution and `111` in a text with one deletion, while `111` matches `1101` after one insertion.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    ROLLING_HASH_MULTIPLIER,
    Batches,
    Words,
    chunks,
    hash_strings,
)
from airledger.operators.lookup import Lookup

# Mask families, each ordered shortest first. Per family, the first sufficiently rare seed is used.
SEED_MASKS = (("11", "111", "1111", "11111", "111111"), ("1101", "11011"), ("10101",))

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_WORD_HASH_BITS = 18
_FILTER_BITS = range(16, 29)
_FILTER_BITS_PER_SEED = 1024


def extract_normalized_words(texts: pa.Array) -> Words:
    """Extract lowercase words without punctuation. In unspaced scripts, each character is a word."""

    def normalize(vocabulary: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", ""
        )

    if pc.any(pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN)).as_py():
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return Words.of(texts, normalize)


def _slots(hashes: np.ndarray, hash_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - hash_bits)).view(np.int64)


def _hash_spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by `mask` at every start position where the mask fits."""
    n_positions = max(len(hashes) - len(mask) + 1, 0)
    rolling_hashes = hashes[:n_positions].copy()
    for offset in range(1, len(mask)):
        if mask[offset] == "1":
            rolling_hashes *= ROLLING_HASH_MULTIPLIER
            rolling_hashes += hashes[offset : offset + n_positions]
    return rolling_hashes


def compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute corpus word surprisal in bits, using a fixed number of hash slots."""

    def count_words(batches: Batches) -> Batches:
        partition_counts = np.zeros(2**_WORD_HASH_BITS)
        for chunk in chunks(batches):
            words = extract_normalized_words(chunk["text"])
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            slots = _slots(hash_strings(words.vocabulary), _WORD_HASH_BITS)
            partition_counts += np.bincount(slots, word_counts, len(partition_counts))
        nonzero_slots = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"slot": nonzero_slots, "n": partition_counts[nonzero_slots]}
        )

    counts = texts.select("text").mapInArrow(count_words, "slot bigint, n double")
    counts = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    smoothed_counts = np.full(2**_WORD_HASH_BITS, 0.1)
    smoothed_counts[counts["slot"].to_numpy()] += counts["n"].to_numpy()
    return np.log2(smoothed_counts.sum() / smoothed_counts).astype(np.float32)


def select_rare_seeds(
    hashes: np.ndarray,
    is_informative: np.ndarray,
    surprisal: np.ndarray,
    min_surprisal: float,
) -> dict[int, int]:
    """Return {seed hash: start word index} for a text's rare seeds containing an informative word.

    A seed qualifies if it has at least `min_surprisal` bits or uses the longest contiguous mask.
    """
    word_surprisal = surprisal[_slots(hashes, _WORD_HASH_BITS)]
    seeds = {}
    for family in SEED_MASKS:
        needs_seed = np.ones(len(hashes), bool)
        for mask in (mask for mask in family if len(mask) <= len(hashes)):
            mask_bits = np.array(list(mask), int)
            seed_hashes = _hash_spaced_seeds(hashes, mask).view(np.int64)
            is_rare = (np.correlate(word_surprisal, mask_bits) >= min_surprisal) | (
                mask == SEED_MASKS[0][-1]
            )
            has_informative_word = np.correlate(is_informative, mask_bits) > 0
            starts = np.flatnonzero(
                is_rare & has_informative_word & needs_seed[: len(seed_hashes)]
            )
            seeds = dict(zip(seed_hashes[starts].tolist(), starts.tolist())) | seeds
            needs_seed[starts] = False
    return seeds


def _build_seed_filter(seeds: Lookup) -> tuple[np.ndarray, int]:
    """Return a bitmap of at most 32 MB with a bit set for each seed, and log2 of its size in bits."""
    required_bits = math.ceil(math.log2(1 + seeds.row_count * _FILTER_BITS_PER_SEED))
    hash_bits = min(max(required_bits, _FILTER_BITS[0]), _FILTER_BITS[-1])
    slots = seeds.table.select(
        F.shiftrightunsigned("seed", 64 - hash_bits).alias("slot")
    )
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell"))
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(2 ** (hash_bits - 6), "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint8), hash_bits


def find_seed_hits(texts: DataFrame, seeds: Lookup) -> DataFrame:
    """Return the `seeds` row for each seed occurrence, with the text's `key` and the `word` index.

    Tasks prefilter candidates before the join, using a bitmap with no false negatives and few
    false positives.
    """
    bitmap, hash_bits = _build_seed_filter(seeds)

    def probe_filter(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            words = extract_normalized_words(chunk["text"])
            hashes, offsets = words.hashes(), words.offsets()
            for mask in sum(SEED_MASKS, ()):
                seed_hashes = _hash_spaced_seeds(hashes, mask)
                # The bitmap is sparse, so checking whole bytes first avoids most bit tests.
                starts = np.flatnonzero(
                    bitmap.take(_slots(seed_hashes, hash_bits - 3)) != 0
                )
                slots = _slots(seed_hashes[starts], hash_bits)
                starts = starts[bitmap[slots >> 3] >> (slots & 7) & 1 == 1]
                starts = starts[
                    words.owner[starts] == words.owner[starts + len(mask) - 1]
                ]
                text_indices = words.owner[starts]
                columns = [
                    chunk["key"].take(text_indices),
                    seed_hashes[starts].view(np.int64),
                    starts - offsets[text_indices],
                ]
                yield pa.record_batch(columns, ["key", "seed", "word"])

    candidates = texts.mapInArrow(probe_filter, "key binary, seed bigint, word bigint")
    return seeds.attach(candidates, "seed", "inner")
