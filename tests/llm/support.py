"""Synthetic text generators and edge-case inputs that every corpus operator must handle."""

import functools
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a\u00a0b \ufeff😀 É",
    "\x00",
    "y" * 30_000,
]

# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "spans",
    "score",
    "size",
    "node",
    "kept0",
    "a.b",
    "OFFSET",
    "blob",
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate multiline text from synthetic words with a skewed frequency distribution."""
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(4000)
    ]
    rng = random.Random(seed)
    sampled_words = [
        vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in sampled_words
    ).strip()


@functools.cache
def long_text() -> str:
    """Return a text larger than 1 MiB, which exceeds what a task processes at a time."""
    return generate_text(77, 190_000)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def make_vectors_df(
    spark: SparkSession, vectors: list, ids: list | None = None
) -> DataFrame:
    rows = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def write_embeddings(spark: SparkSession, folder: Path, vectors: list) -> str:
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    df.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
