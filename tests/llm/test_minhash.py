import itertools
import random
import re

import numpy as np
import pytest

from airledger.llm import minhash
from airledger.llm.minhash import find_minhash_groups
from airledger.llm.queries import minhash_duplicate_groups, read_corpus_table
from airledger.llm.shingles import SimilarityConfig
from airledger.llm.sketches import SketchConfig, pairwise_hamming_distances
from airledger.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    long_text,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

BIGRAM_SIMILARITY = SimilarityConfig(words=2, percent=80)


def brute_force_groups(texts: dict[int, str | None]) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return set(itertools.pairwise(words)) or set(words)

    shingles, labels = {id: extract_shingles(text) for id, text in texts.items()}, {
        id: id for id in texts
    }
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            pair_labels = labels[a], labels[b]
            labels = {
                id: min(pair_labels) if label in pair_labels else label
                for id, label in labels.items()
            }
    return [
        (id, len(shingles[id]), labels[id], labels[id] == id) for id in sorted(texts)
    ]


def sample_set_pairs(
    config: SketchConfig, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return MinHash samples for 400 set pairs, each set having `n_shared` shared and `n_unique` unique shingles."""
    hashes = np.random.default_rng(n_unique).integers(
        0, 2**64, (400, n_shared + 2 * n_unique), np.uint64
    )
    return config.samples(list(hashes[:, n_unique:])), config.samples(
        list(hashes[:, :-n_unique])
    )


@pytest.mark.parametrize("own, error", [(5, 0.012), (20, 0.025)])
def test_odd_sketches_estimate_high_similarities_accurately(own, error):
    config = SketchConfig()
    left, right = map(config.odd_sketches, sample_set_pairs(config, 200 - 2 * own, own))
    estimates = config.estimate(pairwise_hamming_distances(left, right).diagonal())
    assert (
        estimates.mean() == pytest.approx(1 - own / 100, abs=0.004)
        and estimates.std() < error
    )


def test_lsh_bands_and_sketch_filter_separate_threshold_pairs_from_dissimilar_pairs():
    config = SketchConfig()
    max_distance = config.most_differing(0.8)
    for n_unique, should_pass in ((20, True), (50, False)):
        samples = sample_set_pairs(config, 200 - 2 * n_unique, n_unique)
        distances = pairwise_hamming_distances(
            *map(config.odd_sketches, samples)
        ).diagonal()
        assert ((distances <= max_distance) == should_pass).all()
        band_matches = np.equal(*map(config.band_keys, samples))
        assert band_matches.mean() == pytest.approx(
            (1 - n_unique / 100) ** config.rows, abs=0.01
        )
    assert config.miss_chance(0.8) < 1e-7 and config.most_differing(1.0) == 0


@pytest.mark.parametrize("is_cramped", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 16)
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 500)
    rng = random.Random(0)
    chain = [generate_text(1, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 4))
    cluster = [
        replace_random_words(generate_text(2, 80), seed, rng.randint(1, 6))
        for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, rng.randint(3, 30))}"
        for seed in range(10, 60)
    ]
    boundary_texts = ["a b c d e", "A b c d e f", "a b c d e f g h", "x", "X", "É", "é"]
    texts = [
        *chain,
        *cluster,
        *[cluster[0].upper()] * 100,
        *shared_prefix_texts,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = find_minhash_groups(make_documents_df(spark, texts), BIGRAM_SIMILARITY)
    assert collect_sorted_rows(groups_df) == brute_force_groups(dict(enumerate(texts)))


def test_corpus_query_matches_brute_force(spark, small_tables):
    texts = {
        row.doc_id: row.text for row in read_corpus_table(spark, small_tables).collect()
    }
    assert collect_sorted_rows(
        minhash_duplicate_groups(spark, small_tables)
    ) == brute_force_groups(texts)


def test_handles_duplicate_ids_long_texts_conflicting_columns_and_empty_input(spark):
    text, other = long_text(), generate_text(1, 50)
    texts = [
        text,
        text,
        None,
        text + " more",
        text,
        other,
        other,
        other + " too",
        other + " too",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, [5, 5, 5, 7, None, 8, 8, 9, 9])
    )
    assert collect_sorted_rows(
        find_minhash_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(5, 5, True)] * 3,
        (7, 5, False),
        *[(8, 8, True)] * 2,
        *[(9, 8, False)] * 2,
    ]
    assert find_minhash_groups(docs_df.limit(0)).isEmpty()
