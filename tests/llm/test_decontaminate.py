import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm import decontaminate
from airledger.llm.decontaminate import (
    MATCH,
    PENALTY,
    MatchConfig,
    smith_waterman_align,
    find_contamination,
)
from airledger.llm.queries import benchmark_leaks, read_corpus_table
from airledger.llm.seeds import extract_normalized_words
from airledger.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            diagonal_score = scores[i - 1, j - 1] + (MATCH if a == b else -PENALTY)
            scores[i, j] = max(
                0,
                diagonal_score,
                scores[i - 1, j] - PENALTY,
                scores[i, j - 1] - PENALTY,
            )
    score, item_end, passage_end = smith_waterman_align(
        np.array(item), np.array(passage)
    )
    assert score == scores.max() == scores[item_end, passage_end]


@pytest.mark.parametrize("broadcast_limit", [2**24, 0])
def test_flags_edited_copies_but_not_clean_texts(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(
        decontaminate, "SUSPECTS_PER_ROW", 500 if broadcast_limit else 1
    )
    items = [generate_text(seed, 40) for seed in range(1000, 1005)]
    words = items[2].split()
    contaminated_texts = [
        f"{generate_text(1, 10)} {items[0].upper()} {generate_text(2, 20_000)}",
        f"{generate_text(3, 500)} {replace_random_words(items[1], 0, 8)}",
        " ".join([*words[:10], "with", "more", *words[10:25], *words[28:]]),
        f"{replace_random_words(items[4], 0, 2)} {generate_text(4, 300)} {items[3]}",
    ]
    clean_texts = [
        " ".join(words[:6]),
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(10, 200)),
    ]
    docs_df = make_documents_df(
        spark, [*contaminated_texts, *[contaminated_texts[1]] * 100, *clean_texts]
    )
    actual = collect_by_id(
        find_contamination(
            docs_df, make_benchmark_df(spark, [*items, items[0], *EDGE_CASE_TEXTS])
        )
    )
    assert [tuple(match) for match in actual[0].matches] == [(1.0, 0, 10, 50)]
    assert [
        [match.item_id for match in actual[doc_id].matches] for doc_id in (1, 2, 3)
    ] == [[1], [2], [3, 4]]
    assert 0.6 < actual[1].matches[0].score < 0.8
    assert sorted(doc_id for doc_id, row in actual.items() if row.contaminated) == list(
        range(104)
    )


def test_shared_template_alone_is_not_contamination(spark):
    template = generate_text(0, 20)
    items = [f"{template} {generate_text(seed, 15)}" for seed in range(1, 40)]
    texts = [
        f"{template} {generate_text(99, 50)}",
        generate_text(100, 50) + " " + items[7],
    ]
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert not actual[0].contaminated
    assert actual[1].matches[0].item_id == 7


def test_handles_shared_passages_short_items_and_cjk_text(spark, caplog):
    items, contaminated_texts, clean_texts = (
        ["the", "zorb quillet vexmoor jubjub wyrm"],
        [],
        [],
    )
    for count in (2, 20, 21):
        passage, prompt = generate_text(count, 200), generate_text(100 + count, 14)
        items += [
            f"{passage} {generate_text(1000 * count + n, 10)}" for n in range(count)
        ]
        items += [
            f"{prompt} {generate_text(1000 * count + 500 + n, 9)}" for n in range(count)
        ]
        contaminated_texts += [passage]
        clean_texts += [prompt]
    question = "".join(map(chr, random.Random(0).sample(range(0x4E00, 0x5600), 54)))
    items += [question]
    contaminated_texts += [
        items[1],
        f"问：{question[:20]}，{question[21:]}？",
        generate_text(21_507, 9),
    ]
    clean_texts += ["the", "zorb quillet vexmoor jubjub", question[:5]]
    texts = [
        f"{generate_text(n, 60)} {x} {generate_text(n + 99, 9)}"
        for n, x in enumerate(contaminated_texts + clean_texts, 300)
    ]

    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    match_counts = [len(actual[doc_id].matches) for doc_id in range(len(texts))]
    assert match_counts == [2, 20, 21, 1, 1, 1, *[0] * len(clean_texts)]
    assert "item_id=0" in caplog.text and "item_id=1" not in caplog.text


# Each edit maps the word at a given index of a benchmark item to its replacement words.
EDITS = {
    "every third replaced": lambda index, word, rng: (
        ["new"] if index % 3 == 2 else [word]
    ),
    "every fourth replaced": lambda index, word, rng: (
        ["new"] if index % 4 == 3 else [word]
    ),
    "every second replaced": lambda index, word, rng: ["new"] if index % 2 else [word],
    "every third left out": lambda index, word, rng: [] if index % 3 == 2 else [word],
    "one put in after every second": lambda index, word, rng: (
        [word, "new"] if index % 2 else [word]
    ),
    "one put in after each": lambda index, word, rng: [word, "new"],
    "at random": lambda index, word, rng: rng.choice(
        [[word]] * 7 + [["new"], [], [word, "new"]]
    ),
}


def test_seeded_search_has_high_recall_against_brute_force_alignment(spark):
    rng = random.Random(0)
    filler = generate_text(0, 20_000).split()
    items = [generate_text(seed, rng.randint(12, 80)) for seed in range(1000, 1025)]
    edited_copies = [
        (
            edit_name,
            [
                token
                for index, word in enumerate(item.split())
                for token in edit(index, word, rng)
            ],
        )
        for edit_name, edit in EDITS.items()
        for item in items
    ]
    texts = [" ".join([*rng.sample(filler, 150), *words]) for _, words in edited_copies]
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    actual = {
        (doc_id, match.item_id)
        for doc_id, row in actual.items()
        for match in row.matches
    }

    def hash_words(raw_texts: list[str]) -> list[np.ndarray]:
        return [
            extract_normalized_words(pa.array([text])).hashes() for text in raw_texts
        ]

    expected = {
        (doc_id, item_id)
        for (item_id, item), (doc_id, text) in product(
            *map(enumerate, map(hash_words, (items, texts)))
        )
        if smith_waterman_align(item, text)[0] >= MatchConfig().needed_of_own(len(item))
    }
    assert actual <= expected
    for edit_name in EDITS:
        expected_for_edit = {
            pair for pair in expected if edited_copies[pair[0]][0] == edit_name
        }
        assert (
            len(expected_for_edit & actual) >= 0.9 * len(expected_for_edit) > 0
        ), edit_name


def test_benchmark_leaks_flags_all_verbatim_matches(spark, ordinary_tables):
    items = [
        row.text
        for row in read_corpus_table(spark, ordinary_tables, "benchmark").collect()
    ]
    rows = read_corpus_table(spark, ordinary_tables).collect()
    verbatim_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    flagged_ids = set(
        collect_by_id(benchmark_leaks(spark, ordinary_tables).filter("contaminated"))
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(rows)
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    item = generate_text(0, 30)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [item, item, None], [1, 1, None])
    )
    benchmark_df = add_conflicting_columns(make_documents_df(spark, [item], [None]))
    benchmark_df = benchmark_df.withColumnRenamed("doc_id", "item_id")
    actual = find_contamination(docs_df, benchmark_df).collect()
    assert sorted((row.contaminated, row.key) for row in actual) == [
        (False, "extra"),
        (True, "extra"),
        (True, "extra"),
    ]
    assert (
        find_contamination(docs_df, benchmark_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 3
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
