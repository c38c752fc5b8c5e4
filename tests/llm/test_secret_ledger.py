"""All credentials in this module are fake test data."""

import random
import re
from dataclasses import replace

import pytest

from airledger.llm import secret_ledger
from airledger.llm.queries import read_corpus_table, secret_spans
from airledger.llm.secret_ledger import (
    BASE_RULES,
    RULES,
    Rule,
    read_ledger,
    scan_versions,
)
from airledger.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
HISTORY_SCHEMA = "path string, commit int, text string"


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_span_kinds(spans_df) -> dict:
    return {
        (row.path, row.commit): [span.kind for span in row.spans]
        for row in spans_df.collect()
    }


def test_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"=: \"'😀\n",
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "AKIA",
        "ABCDEF12",
    ]
    fragments += ["0123abcdef99"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += ["token=token: abcdefgh", "secret=abcdefg " * 5000, *EDGE_CASE_TEXTS]
    actual = collect_by_id(
        scan_versions(
            make_documents_df(spark, texts), str(tmp_path / "ledger"), BASE_RULES
        )
    )
    for doc_id, text in enumerate(texts):
        assert [
            (s.kind, s.start, s.end) for s in actual[doc_id].spans
        ] == reference_spans(text), text


def test_corpus_query_matches_reference_spans(spark, ordinary_tables):
    actual = collect_by_id(secret_spans(spark, ordinary_tables))
    for row in read_corpus_table(spark, ordinary_tables).collect():
        expected = ",".join(
            ":".join(map(str, span)) for span in reference_spans(row.text)
        )
        assert actual[row.doc_id].spans == expected
    assert any(row.n_assign and row.n_hex for row in actual.values())


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_only_unseen_blobs_and_rules_are_scanned(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    ledger_path = str(tmp_path / "ledger")

    def count_rules_per_scan() -> list[int]:
        return sorted(
            len(row.versions) for row in read_ledger(spark, ledger_path).collect()
        )

    rows = [
        ("a", 1, "password=hunter22"),
        ("b", 1, "password=hunter22"),
        ("a", 2, "clean"),
    ]
    expected = {("a", 1): ["assign"], ("b", 1): ["assign"], ("a", 2): []}
    for _ in range(2):
        assert (
            collect_span_kinds(
                scan_versions(spark.createDataFrame(rows, HISTORY_SCHEMA), ledger_path)
            )
            == expected
        )
        assert count_rules_per_scan() == [len(RULES)] * 2

    history_df = spark.createDataFrame(
        [*rows, ("c", 3, "db://me:letmein@host")], HISTORY_SCHEMA
    )
    assert collect_span_kinds(scan_versions(history_df, ledger_path)) == expected | {
        ("c", 3): ["url_login"]
    }
    assert count_rules_per_scan() == [len(RULES)] * 3

    updated_rules = [
        replace(RULES[0], min_length=12),
        *RULES[1:],
        Rule("word", "clean"),
    ]
    actual = collect_span_kinds(scan_versions(history_df, ledger_path, updated_rules))
    assert actual == {
        ("a", 1): [],
        ("b", 1): [],
        ("a", 2): ["word"],
        ("c", 3): ["url_login"],
    }
    assert count_rules_per_scan() == [2] * 3 + [len(RULES)] * 3
    assert "hunter22" not in str(read_ledger(spark, ledger_path).collect())


def test_detects_full_private_keys_without_shuffling_previously_scanned_texts(
    spark, tmp_path, monkeypatch
):
    header, footer = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    lines = [header, *["bWFkZSB1cCBmb3IgdGhlIHRlc3Q+"] * 3000]
    keys = [
        "\n".join([*lines, "Proc-Type: 4", "Zz==", footer]),
        "\\n".join(lines),
        header,
    ]
    scanned_texts = [f"old text {n}" for n in range(2000)]
    ledger_path = str(tmp_path / "ledger")
    scan_versions(make_documents_df(spark, scanned_texts), ledger_path)

    original_scan = secret_ledger._scan
    shuffled_counts = []

    def count_and_scan(contents_df, *args):
        shuffled_counts.append(contents_df.count())
        return original_scan(contents_df, *args)

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(secret_ledger, "_scan", count_and_scan)
    actual = collect_by_id(
        scan_versions(
            make_documents_df(spark, [f"a {key} z" for key in keys] + scanned_texts),
            ledger_path,
        )
    )
    for doc_id, key in enumerate(keys):
        assert list(map(tuple, actual[doc_id].spans)) == [
            (2, 2 + len(key), "private_key")
        ]
    assert 3 <= shuffled_counts[0] < 20


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tmp_path):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, ["f" * 24, "f" * 24, None], [1, 1, None])
    )
    actual = scan_versions(docs_df, str(tmp_path / "ledger")).collect()
    assert sorted(len(row.spans) for row in actual) == [0, 1, 1]
    assert {row["row"] for row in actual} == {"extra"}
    assert scan_versions(docs_df.limit(0), str(tmp_path / "other")).count() == 0
    assert scan_versions(docs_df.select("text"), str(tmp_path / "ledger")).count() == 3
