"""Detect benchmark items, including edited copies, in training documents.

Rare word n-grams from the items serve as seeds. A join on the seeds finds candidate passages, which
are verified by word-level Smith-Waterman alignment. Case and punctuation are ignored.

Items often share words, such as a prompt or a passage that they all ask about. Shared words form one
search target however many items contain them, and each item is seeded by its unique words. This
avoids aligning a text that contains a common prompt with every item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, chunks, map_texts, ngram_hashes
from airledger.llm.columns import pack_row_struct, content_hash, text_or_empty
from airledger.llm.seeds import (
    extract_normalized_words,
    select_rare_seeds,
    find_seed_hits,
    compute_word_surprisal,
)
from airledger.operators.lookup import Lookup
from airledger.problems import report_problems
from airledger.scratch import materialize
from airledger.tasks import Records, map_records

# Alignment score for a matching word, and the penalty for a mismatch or gap.
MATCH, PENALTY = 2, 1
# Approximate number of candidate targets batched into one row with their text.
SUSPECTS_PER_ROW = 500

_BAND_WORDS = 16
_TARGET_SCHEMA = """
    item binary, item_id bigint, n_words bigint, needed double, target binary, words binary,
    own_words binary, own_needed double, seeds array<struct<seed:bigint,target_word:bigint>>
"""
_ALIGNMENT_SCHEMA = """
    key binary, target binary, points bigint, has_own boolean, first_word bigint, end_word bigint
"""
_MATCHES_TYPE = (
    "array<struct<score:double,item_id:bigint,first_word:bigint,end_word:bigint>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting alignments. Scores are in matching words.

    A seed's words have `seed_bits` of surprisal in the corpus. An item's words are shared where
    another item has the same `min_words` consecutive words, and are unique to it elsewhere.

    A text matches an item if it scores `min_score` of the item's unique words, or `long_words` of
    them, and at least `min_words`. It also matches if it scores `min_score` of the whole item, and
    at least `min_words` (or all of a shorter item). Since shared words may be just a prompt, they
    suffice on their own only if they reach `passage_words`, or `passage_share` of the item.
    """

    seed_bits: float = 32.0
    min_score: float = 0.5
    long_words: int = 13
    min_words: int = 6
    passage_words: int = 50
    passage_share: float = 0.9

    def needed_of_own(self, n_unique: int) -> float:
        """Return the minimum alignment score for a match on an item's unique words."""
        return MATCH * max(
            min(self.min_score * n_unique, self.long_words), self.min_words
        )

    def needed(self, n_words: int, n_unique: int) -> float:
        """Return the minimum alignment score for a match on the whole item."""
        prompt_threshold = n_words - n_unique + self.min_score * n_unique
        evidence_threshold = min(
            prompt_threshold, self.passage_words, self.passage_share * n_words
        )
        return MATCH * max(
            self.min_score * n_words, min(self.min_words, n_words), evidence_threshold
        )


def smith_waterman_align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its exclusive end offsets in item and passage."""
    gap_costs = PENALTY * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -PENALTY)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - PENALTY), 0)
        # With a linear gap penalty, one running maximum covers any number of skipped passage words.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def _prepare_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct `item` with its `words` and the start offsets of its `shared` n-grams."""

    def tokenize(texts: pa.Array) -> list:
        words = extract_normalized_words(texts)
        hashes = words.hashes()
        offsets = words.offsets()[1:-1]
        ngrams, starts = ngram_hashes(hashes, words.owner, ngram_size)
        ngrams_by_item = np.split(
            ngrams.view(np.int64), np.searchsorted(starts, offsets)
        )
        return [
            [item_hashes.tobytes() for item_hashes in np.split(hashes, offsets)],
            ngrams_by_item,
        ]

    texts = benchmark.select(F.col("item_id").cast("bigint"), "text")
    items = map_texts(
        texts, tokenize, "words binary, runs array<bigint>", keep=["item_id"]
    )
    items = items.groupBy(content_hash(F.col("words")).alias("item")).agg(
        F.min("item_id").alias("item_id"),
        *(F.first(x).alias(x) for x in ("words", "runs")),
    )
    items = materialize(items)
    ngrams = items.select("item", F.posexplode("runs").alias("at", "run"))
    item_hash = F.xxhash64("item")
    shared = ngrams.groupBy("run").agg(
        (F.min(item_hash) != F.max(item_hash)).alias("is_shared")
    )
    positions = Lookup.of(shared.filter("is_shared").select("run")).attach(
        ngrams, "run", "semi"
    )
    positions = positions.groupBy("item").agg(F.collect_list("at").alias("shared"))
    return items.drop("runs").join(positions, "item", "left")


def _build_targets(
    surprisal: np.ndarray, matching: MatchConfig, items: Records
) -> Records:
    """Yield a search target for each item, and one for its shared words if they alone can match."""
    for item in items:
        words = np.frombuffer(item["words"], np.uint64)
        is_unique = np.ones(len(words), bool)
        for start in item["shared"] or ():
            is_unique[start : start + matching.min_words] = False
        n_unique = int(is_unique.sum())
        item |= {"n_words": len(words), "needed": matching.needed(len(words), n_unique)}

        def make_target(
            target_words: np.ndarray, seed_mask: np.ndarray, unique_words: bytes
        ) -> dict:
            seeds = select_rare_seeds(
                target_words, seed_mask, surprisal, matching.seed_bits
            )
            return item | {
                "target": xxhash.xxh3_128_digest(target_words.tobytes() + unique_words),
                "words": target_words.tobytes(),
                "own_words": unique_words,
                "own_needed": (
                    matching.needed_of_own(n_unique) if unique_words else np.inf
                ),
                "seeds": list(seeds.items()),
            }

        yield make_target(words, is_unique, (words * is_unique).tobytes())
        if MATCH * (len(words) - n_unique) >= item["needed"] > 0:
            yield make_target(
                words[~is_unique], np.ones(len(words) - n_unique, bool), b""
            )


def _candidate_ranges(bands: list[int], item_length: int) -> Iterator[tuple[int, int]]:
    """Yield the merged word ranges that could contain an item starting in one of `bands`."""
    padding = _BAND_WORDS + item_length // 2
    starts = np.sort(bands) * _BAND_WORDS
    for group in np.split(
        starts, 1 + np.flatnonzero(np.diff(starts) > item_length + 2 * padding)
    ):
        yield max(int(group[0]) - padding, 0), int(group[-1]) + item_length + padding


def _find_best_alignment(text: np.ndarray, candidate: dict) -> dict | None:
    """Return a target's best alignment with a text, or None if it is too weak to match any item."""
    target = np.frombuffer(candidate["words"], np.uint64)
    ranges = list(_candidate_ranges(candidate["bands"], len(target)))
    alignments = [(smith_waterman_align(target, text[a:b]), a) for a, b in ranges]
    (score, target_end, end), offset = max(alignments, key=lambda result: result[0][0])
    has_unique_match = score >= candidate["own_needed"]
    if has_unique_match and candidate["own_words"] != candidate["words"]:
        unique_words = np.frombuffer(candidate["own_words"], np.uint64)
        has_unique_match = any(
            smith_waterman_align(unique_words, text[a:b])[0] >= candidate["own_needed"]
            for a, b in ranges
        )
    if not (has_unique_match or score >= candidate["needed"]):
        return None
    reversed_prefix = text[offset : offset + end][::-1][
        : (1 + MATCH // PENALTY) * target_end
    ]
    start = (
        offset
        + end
        - smith_waterman_align(target[:target_end][::-1], reversed_prefix)[2]
    )
    return {
        "points": score,
        "has_own": has_unique_match,
        "first_word": start,
        "end_word": offset + end,
    }


def _align_candidates(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        words = extract_normalized_words(chunk["text"])
        texts = np.split(words.hashes(), words.offsets()[1:-1])
        alignments = [
            {"key": key.as_py(), "target": candidate["target"], **alignment}
            for key, text, candidates in zip(chunk["key"], texts, chunk["suspects"])
            for candidate in candidates.as_py()
            if (alignment := _find_best_alignment(text, candidate))
        ]
        if alignments:
            yield pa.RecordBatch.from_pylist(alignments)


def _compute_alignments(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Align each distinct text with every distinct target that shares a seed with it."""
    target_cols = ["words", "own_words", "own_needed", "needed"]
    first_aggs = [F.first(name).alias(name) for name in ("seeds", *target_cols[:-1])]
    targets = targets.groupBy("target").agg(
        *first_aggs, F.min("needed").alias("needed")
    )
    hits = find_seed_hits(texts, Lookup.of(targets.select("target", F.inline("seeds"))))

    band = F.floor((F.col("word") - F.col("target_word")) / _BAND_WORDS)
    candidates = hits.groupBy("key", "target").agg(F.collect_set(band).alias("bands"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("target"))
    candidates = candidates.withColumn("share", F.floor(row_number / SUSPECTS_PER_ROW))
    candidates = Lookup.of(targets.select("target", *target_cols)).attach(
        candidates, "target", "inner"
    )
    candidate_list = F.collect_list(F.struct("target", "bands", *target_cols)).alias(
        "suspects"
    )
    candidates = Lookup.of(
        candidates.groupBy("key", "share").agg(candidate_list).drop("share")
    )

    candidate_texts = Lookup.of(candidates.table.select("key")).attach(
        texts, "key", "semi"
    )
    to_align = candidates.attach(
        candidate_texts.dropDuplicates(["key"]), "key", "inner"
    )
    return to_align.mapInArrow(_align_candidates, _ALIGNMENT_SCHEMA)


def _aggregate_matches(alignments: DataFrame, targets: DataFrame) -> DataFrame:
    """Collect `matches` per text `key`: the best alignment of each item that meets a threshold."""
    items = Lookup.of(targets.select("target", "item", "item_id", "n_words", "needed"))
    matches = items.attach(alignments, "target", "inner").filter(
        "has_own OR points >= needed"
    )
    score = (F.col("points") / (MATCH * F.col("n_words"))).alias("score")
    ranked = F.struct(
        -score, F.struct(score, "item_id", "first_word", "end_word").alias("match")
    )
    best = matches.groupBy("key", "item").agg(F.min(ranked).alias("ranked"))
    return best.groupBy("key").agg(
        F.sort_array(F.collect_list("ranked"))["match"].alias("matches")
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add each document's `matches` in `benchmark` (`item_id`, `text`) and a `contaminated` flag.

    A match has `item_id`, a `score` (1 for a complete copy) and the word range [`first_word`,
    `end_word`). Matches are sorted by descending score, then by id. Items with the same words are
    deduplicated, keeping the lowest id. Duplicate texts are aligned once, and `doc_id` is not used.

    Texts are searched in full regardless of length. Null and empty texts in either input never
    match. Neither do items too short and common to have a seed; these are reported by id.
    Duplicate rows are preserved. An empty benchmark flags no documents, and empty `documents`
    returns no rows.
    """
    key = content_hash(text_or_empty()).alias("key")
    texts = documents.select(key, text_or_empty().alias("text"))
    build_targets = partial(_build_targets, compute_word_surprisal(texts), matching)
    targets = materialize(
        map_records(
            _prepare_benchmark_items(benchmark, matching.min_words),
            build_targets,
            _TARGET_SCHEMA,
        )
    )
    seed_counts = targets.groupBy("item", "item_id").agg(
        F.sum(F.size("seeds")).alias("n_seeds")
    )
    unseeded = seed_counts.filter("n_seeds = 0").select("item_id")
    report_problems(
        unseeded, "items too short and common to be told from chance", strict=False
    )

    matches = _aggregate_matches(_compute_alignments(texts, targets), targets)
    packed_rows = documents.select(
        pack_row_struct(documents, ["matches", "contaminated"]), key
    )
    return (
        Lookup.of(matches)
        .attach(packed_rows, "key")
        .select(
            "row.*",
            F.coalesce("matches", F.array().cast(_MATCHES_TYPE)).alias("matches"),
            F.col("matches").isNotNull().alias("contaminated"),
        )
    )
