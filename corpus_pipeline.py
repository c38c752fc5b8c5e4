"""Convert raw documents into packed training sequences.

Each stage reads the previous stage's output. Results are materialized to the cluster's shared
storage between stages, so losing an executor only requires recomputing part of one stage. The
stage's temporary tables and the previous stage's output are then deleted.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import column
from airledger.llm.batches import limit_arrow_batch_size
from airledger.llm.columns import pack_row_struct
from airledger.llm.decontaminate import find_contamination
from airledger.llm.jaccard import drop_near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.queries import (
    PIECE_COLUMNS,
    load_packing_vocabulary,
    read_corpus_table,
)
from airledger.llm.repetition import evaluate_repetition
from airledger.llm.sanitize import sanitize
from airledger.llm.secret_ledger import find_secrets
from airledger.scratch import materialize, own_scratch_folder, temporary_tables
from airledger.session import build_session


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", pack_row_struct(docs, ["text"]))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "row.*").select(*map(column, docs.columns))


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and symbol-heavy documents, including null and empty ones.

    Texts are evaluated without truncation, and duplicate rows are kept or dropped together. Other
    columns pass through regardless of their names or null values. Empty input returns no rows.
    """
    return _unpack_columns(
        evaluate_repetition(_pack_columns(docs)).filter("kept"), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each group.

    Texts are compared without truncation. Null and empty texts never count as duplicates and are
    kept, as are rows with a null ID. Rows that share an ID are deduplicated to one. Other columns
    pass through regardless of their names or null values. Empty input returns no rows.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain an item from the benchmark table in `sf_dir`.

    Texts are searched without truncation. Null and empty texts are kept, and duplicate rows are
    kept or dropped together. Other columns pass through regardless of their names or null values.
    Empty input returns no rows.
    """
    with limit_arrow_batch_size(spark):
        contamination_df = find_contamination(
            _pack_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
        )
    return _unpack_columns(contamination_df.filter("NOT contaminated"), docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and secrets from each text, updating `n_chars` when the text changes.

    Texts are searched without truncation, and null and empty texts are unchanged. All rows are
    kept, including duplicates. Other columns pass through regardless of their names or null values.
    Empty input returns no rows.
    """
    sanitized_df = sanitize(_pack_columns(docs), find_more=find_secrets)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length("sanitized")).otherwise(
            F.col("row.n_chars")
        )
        sanitized_df = sanitized_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(sanitized_df.withColumn("text", F.col("sanitized")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and assign each piece of `ids` a position in a 4096-token sequence.

    Longer texts are split into multiple pieces, and a null or empty text encodes to just the EOS
    token. Every row is packed, including duplicates and rows with a null ID. Other columns are
    ignored regardless of their names. Empty input returns no rows.
    """
    with limit_arrow_batch_size(spark):
        pieces_df = pack_documents(docs, load_packing_vocabulary())
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", keep_unrepetitive),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`. Empty input returns no rows."""
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = own_scratch_folder(spark, name)
        with temporary_tables():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir.uri)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    with temporary_tables():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
