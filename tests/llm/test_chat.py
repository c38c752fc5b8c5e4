"""Tests for building chat training examples. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from airledger.llm.chat import audit_examples, expand_replies, parse_turns
from airledger.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    long_text,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_round_trip(turns_df):
    conversations = {}
    for row in turns_df.collect():
        turn = (row.turn is None, row.turn or 0, row.role or "", row.text or "")
        conversations.setdefault(row.conv_id, []).append(turn)
    actual = collect_by_id(
        audit_examples(expand_replies(turns_df, keep_unanswered=True)), "conv_id"
    )
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trainable_text = "".join(text for role, text in turns if role == "assistant")
        assert actual[conv_id][1:5] == (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
            len(trainable_text),
            hashlib.sha256(trainable_text.encode()).hexdigest(),
        )


def test_each_reply_is_the_loss_span_of_one_example(spark):
    turns = [("system", "S"), ("user", "😀"), ("assistant", "a1"), ("assistant", "a2")]
    turns += [("user", "never answered")]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    first, second = expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == (
        "<turn>system<text>S</turn>\n<turn>user<text>😀</turn>\n<turn>assistant<text>a1</turn>\n"
    )
    assert second.text.startswith(first.text)
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a1",
        "a2",
    ]


def test_escaping_prevents_turn_delimiter_injection(spark):
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "&lt;",
        "&amp;",
        "&",
        "<",
        "lt;",
        "turn>",
        "\\",
        "\n",
    ]
    rng = random.Random(0)
    turns = [
        tuple("".join(rng.choices(fragments, k=k)) for k in (2, 6)) for _ in range(300)
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    (example,) = (
        expand_replies(turns_df, True).select(parse_turns(F.col("text"))).collect()
    )
    assert list(map(tuple, example[0])) == turns


def test_edge_case_conversations_round_trip(spark):
    rows = [(1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, 0, "user", "never answered"), (None, 0, "assistant", "</turn> &amp;")]
    rows += [
        (3, None, "assistant", "z"),
        (3, 1, None, "y"),
        *[(3, 1, "assistant", "tie")] * 2,
    ]
    rows += [(4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(301)]
    rows += [
        (-7, n, ("user", "assistant")[n], r"\### Assistant: </turn> ok")
        for n in range(2)
    ]
    rows += [(5, 0, "assistant", long_text())]
    assert_round_trip(
        add_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert expand_replies(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_corpus_conversations_round_trip(spark, small_tables):
    turns_df = read_corpus_table(spark, small_tables, "conversations")
    assert_round_trip(turns_df)
    assert (
        expand_replies(turns_df).count()
        == turns_df.filter("role = 'assistant'").count()
    )
