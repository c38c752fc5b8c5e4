import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm import crowded_tiles, jaccard
from airledger.llm.batches import splitmix64
from airledger.llm.jaccard import drop_near_duplicates, find_near_duplicate_components
from airledger.llm.queries import near_duplicate_groups, read_corpus_table
from airledger.llm.shingles import SimilarityConfig, bitmap, fold_bitmaps
from airledger.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def brute_force_components(
    texts: dict, similarity: SimilarityConfig = SimilarityConfig()
) -> dict:
    shingles, n = {}, similarity.words
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - n, 0) + 1) if words else []
        shingles[doc_id] = {tuple(words[i : i + n]) for i in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def collect_components(components_df) -> dict:
    return {
        row.doc_id: (row.n_shingles, row.component_id)
        for row in components_df.collect()
    }


def test_corpus_components_match_brute_force(spark, small_tables):
    texts = {
        row.doc_id: row.text for row in read_corpus_table(spark, small_tables).collect()
    }
    assert collect_components(
        near_duplicate_groups(spark, small_tables)
    ) == brute_force_components(texts)


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    base = generate_text(0, 100)
    footer = generate_text(1, 40)
    words = generate_text(2, 600).split()
    texts = [replace_random_words(base, seed, 2 + seed % 4) for seed in range(120)]
    texts += [f"{generate_text(seed, seed % 17)} {footer}" for seed in range(100, 170)]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 500, 12)]
    texts += [" ".join(words[500 : 500 + size]) for size in (7, 8, 13, 16, 21, 28)]
    texts += [
        "Two Words",
        "two\twords",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[footer] * 50,
    ]
    texts += [
        generate_text(3, 20_000),
        replace_random_words(generate_text(3, 20_000), 1, 400),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    components_df = find_near_duplicate_components(
        add_conflicting_columns(make_documents_df(spark, texts, ids))
    )
    assert collect_components(components_df) == brute_force_components(
        dict(zip(ids, texts))
    )


def test_small_blocks_and_shuffle_joins_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", 10)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(1)
    similarity = SimilarityConfig(words=1, percent=70)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(2, 12)))
        for _ in range(400)
    ]
    expected = brute_force_components(dict(enumerate(texts)), similarity)
    assert 50 < len({label for _, label in expected.values()}) < 380
    assert (
        collect_components(
            find_near_duplicate_components(make_documents_df(spark, texts), similarity)
        )
        == expected
    )


def test_splitting_tiles_skewed_by_boilerplate_preserves_components(spark, monkeypatch):
    rng = random.Random(0)
    passages = [generate_text(seed, 30 + seed % 20) for seed in range(40)]
    samples = [rng.sample(passages, 6) for _ in range(1400)]
    samples += [rng.sample(sample, rng.choice([5, 6])) for sample in samples[:100]]
    texts = list(map(" ".join, samples))
    pair_counts = []

    def split_and_count_pairs(assignments_df, *args):
        split_df = crowded_tiles.split_crowded(assignments_df, *args)
        for df in (assignments_df, split_df):
            pair_counts.append(
                crowded_tiles._estimate_workload(df, "contest")
                .groupBy()
                .sum("pairs")
                .first()[0]
            )
        return split_df

    monkeypatch.setattr(jaccard, "split_crowded", split_and_count_pairs)
    expected = brute_force_components(dict(enumerate(texts)))
    assert (
        collect_components(
            find_near_duplicate_components(make_documents_df(spark, texts))
        )
        == expected
    )
    assert (
        len({label for _, label in expected.values()}) < 1460
        and pair_counts[1] < pair_counts[0] / 4
    )


@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
def test_bitmaps_never_underestimate_overlap(a, b):
    bitmaps = [bitmap(splitmix64(np.array(list(members)))) for members in (a, b)]
    bits_a, bits_b = fold_bitmaps(bitmaps, min(map(len, bitmaps)))
    assert (len(a) + len(b) - int(np.bitwise_count(bits_a ^ bits_b).sum())) // 2 >= len(
        a & b
    )


def test_deduplication_keeps_one_row_per_group_and_id(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    texts = [
        text,
        text,
        replace_random_words(text, 0, 1),
        None,
        other_text,
        other_text,
        None,
        None,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, 3, None, 4, 5])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()),
        key=lambda row: row[0] or 0,
    )
    assert actual == [
        (None, other_text),
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_components(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_near_duplicate_components(
            make_documents_df(spark, []), SimilarityConfig(percent=0)
        )
