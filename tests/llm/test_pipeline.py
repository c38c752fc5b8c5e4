"""The email address and credentials in these documents are fake test data."""

import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from airledger.llm.chat import expand_replies
from airledger.llm.queries import personal_data_spans, read_corpus_table, secret_spans
from airledger.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    long_text,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_secret_ledger import reference_spans
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(0, 30)
    original = generate_text(1, 300)
    texts = [
        original,
        original,
        replace_random_words(original, 0, 2),
        "buy now " * 100,
        f"{generate_text(2, 100)} {replace_random_words(benchmark_text, 0, 3)}",
        f"{generate_text(3, 100)} jo@example.org",
        generate_text(4, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df = docs_df.union(docs_df.where("doc_id = 0")).selectExpr(
        "*", "1 AS kept", "2 AS matches"
    )
    add_conflicting_columns(docs_df).write.parquet(f"{path}/documents.parquet")
    make_documents_df(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [[0, 0, 1, 2, 4, 5, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    before = collect_by_id(input_df)
    after = collect_by_id(docs_df)
    assert after[0] == before[0] and after[6] == before[6]
    assert after[5].text.endswith(" [EMAIL]") and after[5].n_chars == len(after[5].text)


def test_pipeline_packs_remaining_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert sorted(token_counts) == [0, 5, 6]
    assert sum(len(piece.ids) for piece in pieces) == 4 * sum(token_counts.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, empty_df, folder).isEmpty()


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("personal_data", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_long_texts(
    spark, folder, name, ids
):
    texts = {
        None: generate_text(5, 80),
        1: None,
        2: "",
        3: generate_text(6, 80),
        4: long_text(),
    }
    input_df = add_conflicting_columns(
        make_documents_df(spark, [*texts.values(), texts[3]], [*texts, 3])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, folder)
    if name == "packing":
        first_pieces = collect_sorted_rows(
            result_df.where("start = 0"), "doc_id", "doc_tokens"
        )
        assert [(id, n > 1) for id, n in first_pieces] == [
            (id, bool(texts[id])) for id in ids
        ]
    else:
        assert result_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(result_df, "doc_id", "text") == [
            (id, texts[id]) for id in ids
        ]


def test_secrets_are_redacted_before_packing(spark, ordinary_tables):
    key = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", "bWFkZSB1cA==", "-----END PRIVATE KEY-----"]
    )
    input_df = read_corpus_table(spark, ordinary_tables).select("doc_id", "text")
    input_df = input_df.union(
        make_documents_df(spark, [f"a {key} b db://jo:letmein@example.org c"], [-1])
    )
    assert any(reference_spans(row.text) for row in input_df.collect())
    redacted = collect_by_id(
        corpus_pipeline.remove_personal_data(spark, input_df, ordinary_tables)
    )
    assert not any(reference_spans(row.text) for row in redacted.values())
    assert redacted[-1].text == "a [SECRET] b db[SECRET][EMAIL] c"


def chat_examples(spark, folder):
    return expand_replies(
        spark.sql("SELECT 1L conv_id, 0 turn, 'assistant' role, 'x' text")
    )


@pytest.mark.parametrize("query", [personal_data_spans, secret_spans, chat_examples])
def test_span_detection_and_chat_formatting_run_no_python_on_executors(
    spark, folder, capsys, monkeypatch, query
):
    monkeypatch.setattr(
        CloudPickleSerializer, "dumps", lambda *_: pytest.fail("code was sent")
    )
    result_df = query(spark, folder)
    result_df.write.format("noop").mode("overwrite").save()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
