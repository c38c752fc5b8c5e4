import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm import classifier
from airledger.llm.classifier import TrainingConfig, fit_classifier, score_quality
from airledger.llm.language import fit_languages, identify_languages
from airledger.llm.queries import predicted_languages, quality_scores, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    long_text,
    generate_text,
    add_conflicting_columns,
)

# Alphabets for three synthetic languages; the first uses two scripts.
ALPHABETS = [
    ("aa", "abcdefgh"),
    ("aa", "абвгдежз"),
    ("bb", "efghijkl"),
    ("cc", "mnopqrsé"),
]
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, label int"


def share(df, condition) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_predicts_language_of_held_out_documents(spark, ordinary_tables):
    labels_df = read_corpus_table(spark, ordinary_tables).select("doc_id", "lang")
    predictions_df = (
        predicted_languages(spark, ordinary_tables)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert (
        share(
            predictions_df,
            "lang = lang_pred AND NOT rejected AND score BETWEEN 0 AND 1",
        )
        > 0.97
    )


def test_language_id_handles_multiple_scripts_unknown_languages_and_edge_cases(spark):
    rows = [
        (n, generate_text(n, 60, letters), lang)
        for lang, letters in ALPHABETS
        for n in range(40)
    ]
    rows += [(None, text, "bb") for text in EDGE_CASE_TEXTS[:3]] + [
        (1, "zzz", None),
        (2, "123", "dd"),
    ]
    labelled_df = add_conflicting_columns(
        spark.createDataFrame(rows * 2, LABELLED_DOCS_SCHEMA)
    )
    model = fit_languages(labelled_df, sample=60)
    assert set(model.languages) == {"aa", "bb", "cc"}

    texts = [generate_text(99, 60, letters) for _, letters in ALPHABETS]
    texts += [
        generate_text(99, 60, "αβγδεζ"),
        generate_text(98, 190_000, "efghijkl"),
        "12 + 3",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_id(
        identify_languages(
            add_conflicting_columns(make_documents_df(spark, texts)), model
        )
    )
    assert [predictions[n][-3::2] for n in range(4)] == [
        (lang, False) for lang, _ in ALPHABETS
    ]
    assert predictions[4].rejected and predictions[4].lang_pred in model.languages
    assert predictions[5].lang_pred == "bb"
    assert [n for n in range(len(texts)) if predictions[n].lang_pred == "und"] == [
        6,
        7,
        8,
        9,
        12,
    ]


def test_language_scores_match_dense_unhashed_tfidf(spark):
    def count_ngrams(text: str) -> Counter:
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    alphabets = {"aa": "abc", "bb": "bcd", "cc": "cdé"}
    rows = [
        (n, generate_text(n, 6, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(9)
    ]
    texts = [text for _, text, _ in rows]
    vocabulary = sorted(set().union(*map(count_ngrams, texts)))
    counts = np.array(
        [
            [doc_counts[ngram] for ngram in vocabulary]
            for doc_counts in map(count_ngrams, texts)
        ]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = vectors.reshape(3, 9, -1).sum(axis=1)
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)

    labelled_df = spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA)
    predictions = identify_languages(
        labelled_df, fit_languages(labelled_df, centroids=1)
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        [*alphabets][n] for n in cosines.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        cosines.max(axis=1), abs=1e-5
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(labelled_df, max_languages=2)


def test_weights_match_reference_ftrl_updates(spark):
    texts = [f"{generate_text(n, 12)} {('good', 'BAD!')[n % 2]}" for n in range(30)]
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(30)], LABELS_SCHEMA
    )
    config = TrainingConfig()
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    examples = labels_df.orderBy(F.xxhash64("doc_id")).collect()
    for doc_id, label in examples * config.mixes * config.passes:
        ((features, values),) = classifier._extract_features(pa.array([texts[doc_id]]))
        x = dict(zip(features.tolist(), values.tolist())) | {-1: 0.1}
        w = {i: compute_weight(i) for i in x}
        probability = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            gradient = (probability - label) * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i], n[i] = z[i] + gradient - sigma * w[i], n[i] + gradient**2

    actual = fit_classifier(make_documents_df(spark, texts), labels_df)
    expected = np.zeros(len(actual))
    expected[list(z)] = [compute_weight(i) * (0.1 if i == -1 else 1) for i in z]
    assert np.allclose(actual, expected, atol=1e-4) and np.count_nonzero(expected) > 100


def test_language_ties_break_alphabetically_and_untrained_model_predicts_undetermined(
    spark,
):
    labelled_df = spark.createDataFrame(
        [(1, "same", "zz"), (1, "same", "aa")], LABELLED_DOCS_SCHEMA
    )
    tied_df = identify_languages(labelled_df, fit_languages(labelled_df))
    assert {row.lang_pred for row in tied_df.collect()} == {"aa"}
    untrained_model = fit_languages(labelled_df.limit(0))
    assert {
        row.lang_pred
        for row in identify_languages(labelled_df, untrained_model).collect()
    } == {"und"}
    assert identify_languages(labelled_df.limit(0), untrained_model).count() == 0


def test_predicts_quality_of_held_out_documents(spark, ordinary_tables):
    labels_df = read_corpus_table(spark, ordinary_tables, "labels")
    predictions_df = (
        quality_scores(spark, ordinary_tables)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .cache()
    )
    assert share(predictions_df.filter("quality = 1"), "predicted = 1") > 0.95
    assert share(predictions_df.filter("quality = 0"), "predicted = 0") > 0.8


def test_sharded_training_learns_bigram_features(spark, monkeypatch):
    monkeypatch.setattr(classifier, "_SHARD_EXAMPLES", 100)
    texts = [
        f"{generate_text(n, 8)} {('click here', 'here click')[n % 2]}"
        for n in range(600)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(450)], LABELS_SCHEMA)
    docs_df = make_documents_df(spark, texts)
    config = TrainingConfig(max_examples=400)
    weights = fit_classifier(docs_df, labels_df, config)
    held_out_df = score_quality(docs_df, weights).filter("doc_id >= 450")
    assert share(held_out_df, "(score > 0.5) = (doc_id % 2 = 1)") > 0.95
    assert np.array_equal(
        weights, fit_classifier(docs_df.repartition(3), labels_df, config)
    )


def test_quality_scoring_handles_edge_case_texts_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, long_text(), long_text()]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 1), None])
    )
    rows = [
        (0, 1),
        (0, 1),
        (1, None),
        (None, 0),
        (3, 1),
        (3, 0),
        (4, 7),
        (7, 0),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(rows, LABELS_SCHEMA)
    predictions = collect_by_id(
        score_quality(docs_df, fit_classifier(docs_df, labels_df))
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        predictions[0].score
        == predictions[1].score
        > 0.5
        > predictions[7].score
        == predictions[None].score
    )

    untrained_weights = fit_classifier(docs_df, labels_df.limit(0))
    assert [
        row.score for row in score_quality(docs_df, untrained_weights).collect()
    ] == [0.5] * len(texts)
    assert (
        score_quality(
            docs_df.limit(0), fit_classifier(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )
