import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from airledger.llm.queries import repetition_verdicts
from airledger.llm.repetition import evaluate_repetition
from airledger.llm.statements import REPETITION_VERDICTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

CLEAN_TEXT = generate_text(1, 300)
TEXTS = [
    CLEAN_TEXT,
    generate_text(2, 20_000),
    "buy now " * 60,
    ("\n" + "x" * 200 + "\n").join(generate_text(seed, 20) for seed in range(5)),
    " ".join(word + "###" for word in generate_text(4, 80).split()),
    "a b c a b c d\n\n \n \na b c a b c d\r\na b c a b c d",
    "a b",
    "c a b",
    *EDGE_CASE_TEXTS,
]


def compute_ngram_coverage(text: str | None, n: int) -> float:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return sum(len(words[i]) for i in covered) / max(sum(map(len, words)), 1)


def assert_verdicts_match_sql(verdicts_df, path):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')"
        )
        expected = pa.table(connection.sql(REPETITION_VERDICTS_SQL))
    assert_same_rows(verdicts_df.toArrow(), expected)


def test_corpus_verdicts_match_sql(spark, small_tables):
    verdicts_df = repetition_verdicts(spark, small_tables)
    assert_verdicts_match_sql(verdicts_df, f"{small_tables}/documents.parquet")


def test_edge_case_verdicts_match_sql(spark, tmp_path):
    docs_df = make_documents_df(spark, TEXTS).coalesce(1)
    path = str(tmp_path / "documents")
    docs_df.write.parquet(path)
    assert_verdicts_match_sql(
        evaluate_repetition(docs_df, keep=["doc_id"]), f"{path}/*.parquet"
    )


def test_ngram_coverage_matches_brute_force_and_rejection_reasons_are_reported(spark):
    verdicts = collect_by_id(
        evaluate_repetition(make_documents_df(spark, TEXTS).coalesce(1))
    )
    for doc_id, text in enumerate(TEXTS):
        for n in (2, 3, 5, 10):
            assert verdicts[doc_id][f"dup_{n}gram_share"] == pytest.approx(
                compute_ngram_coverage(text, n)
            )
    reasons = [verdicts[doc_id].reason for doc_id in range(6)]
    assert reasons == [
        None,
        None,
        "repeated_words",
        "repeated_lines",
        "symbols",
        "too_short",
    ]
    assert [doc_id for doc_id, row in verdicts.items() if row.kept] == [0, 1]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [CLEAN_TEXT, CLEAN_TEXT, None], [7, 7, None])
    )
    verdicts_df = evaluate_repetition(docs_df.selectExpr("*", "'old' AS KEPT"))
    assert verdicts_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [(row.doc_id, row.text, row.kept) for row in verdicts_df.collect()] == [
        (7, CLEAN_TEXT, True),
        (7, CLEAN_TEXT, True),
        (None, None, False),
    ]
    assert evaluate_repetition(docs_df.limit(0)).count() == 0
