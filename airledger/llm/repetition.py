"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airledger.llm.batches import (
    ROLLING_HASH_MULTIPLIER,
    Words,
    map_texts,
    splitmix64,
    duplicate_mask,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must satisfy to be kept. Shares are fractions between 0 and 1.

    `ngram_shares` pairs an n-gram length with the maximum fraction of word characters covered by
    repeated n-grams, including first occurrences. Long repeats are less natural than short ones,
    so their limits are stricter.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    ngram_shares: tuple[tuple[int, float], ...] = (
        (2, 0.9),
        (3, 0.6),
        (5, 0.5),
        (10, 0.4),
    )
    line_share: float = 0.3
    symbols_per_word: float = 0.2


def _repeated_ngram_masks(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n in `lengths` with a mask of the words in n-grams that repeat within their text.

    An n-gram can repeat only if its (n - 1)-word prefix does, so each iteration extends only the
    rolling hashes retained by the previous one.
    """
    hashes = splitmix64(words.codes)
    n_words = len(words.codes)
    text_end = words.offsets()[1:][words.owner]
    starts = np.arange(n_words)
    rolling_hashes = splitmix64(-1 - words.owner)
    for n in range(1, max(lengths) + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_MULTIPLIER + hashes[starts + n - 1]
        )
        if n >= min(lengths):
            order = np.argsort(rolling_hashes)
            duplicate_indices = np.flatnonzero(np.diff(rolling_hashes[order]) == 0)
            is_duplicate = np.zeros(len(starts), bool)
            is_duplicate[order[duplicate_indices]] = is_duplicate[
                order[duplicate_indices + 1]
            ] = True
            starts = starts[is_duplicate]
            rolling_hashes = rolling_hashes[is_duplicate]
        if n in lengths:
            covered = np.zeros(n_words, bool)
            for offset in range(n):
                covered[starts + offset] = True
            yield n, covered


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and character fraction of non-blank lines seen earlier in the same text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
    chars = pc.utf8_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
        codes
    ]
    is_duplicate = duplicate_mask(text_indices * len(encoded.dictionary) + codes) & (
        chars > 0
    )
    sum_by_text = partial(np.bincount, text_indices, minlength=len(texts))
    return sum_by_text(is_duplicate).astype(np.int64), sum_by_text(
        chars * is_duplicate
    ) / np.maximum(sum_by_text(chars), 1)


def _evaluate_texts(rules: RepetitionThresholds, texts: pa.Array) -> list:
    words = Words.of(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    symbols = pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
        words.codes
    ]
    n_words = np.diff(words.offsets())
    word_chars = words.total(chars)
    n_symbols = words.total(symbols)
    n_dup_lines, line_share = _measure_duplicate_lines(texts)
    masks = dict(
        _repeated_ngram_masks(words, {_BASE_WINDOW, *dict(rules.ngram_shares)})
    )
    n_repeat_words = words.total(masks[_BASE_WINDOW])
    shares = {
        n: words.total(chars * masks[n]) / np.maximum(word_chars, 1) for n in masks
    }

    too_short = n_words < rules.min_words
    too_repetitive = 100 * n_repeat_words > rules.repeat_words_percent * n_words
    failures = {
        "too_short": too_short,
        "repeated_words": too_repetitive,
        **{
            f"repeated_{n}grams": shares[n] > max_share
            for n, max_share in rules.ngram_shares
        },
        "repeated_lines": line_share > rules.line_share,
        "symbols": n_symbols > rules.symbols_per_word * n_words,
    }
    failed = np.stack(list(failures.values()))
    passed = ~failed.any(axis=0)
    reason = np.where(
        passed, None, np.array(list(failures), object)[failed.argmax(axis=0)]
    )
    counts = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    ngram_shares = [shares[n] for n, _ in rules.ngram_shares]
    return [
        *counts,
        too_short | too_repetitive,
        passed,
        reason,
        line_share,
        *ngram_shares,
    ]


def evaluate_repetition(
    documents: DataFrame,
    rules: RepetitionThresholds = RepetitionThresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each text, in one pass without a shuffle.

    Returns the `keep` columns (default: all) plus:
    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines` (non-blank lines that duplicate an earlier line) and `dup_line_share`;
    - `n_repeat_words` (words covered by a repeated 3-gram) and one `dup_<n>gram_share` per rule;
    - `base_failed` (too short or too many repeated words), `kept`, and the first failure `reason`.

    Rows are evaluated independently, so duplicate rows get the same result and `doc_id` is unused.
    Null or empty text scores 0 on every metric and fails as too short. Empty input returns no rows.
    Even a very long text is processed in full by a single task.
    """
    share_fields = "".join(f", dup_{n}gram_share double" for n, _ in rules.ngram_shares)
    metrics_schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, reason string, "
        f"dup_line_share double{share_fields}"
    )
    return map_texts(documents, partial(_evaluate_texts, rules), metrics_schema, keep)
