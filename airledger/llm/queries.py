"""Queries that run the corpus operators on a data directory and return easily verified results.

The tables are `documents`, `labels` (`doc_id`, `quality`), `benchmark` (`item_id`, `text`) and
`embeddings` (`vec_id`, `embedding`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.classifier import fit_classifier, score_quality
from airledger.llm.clustering import cluster_vectors
from airledger.llm.decontaminate import find_contamination
from airledger.llm.jaccard import find_near_duplicate_components
from airledger.llm.language import fit_languages, identify_languages
from airledger.llm.minhash import find_minhash_groups
from airledger.llm.packing import split_into_pieces, place_pieces
from airledger.llm.repetition import evaluate_repetition
from airledger.llm.sanitize import ENTITY_KINDS, sanitize
from airledger.llm.secret_ledger import BASE_RULES, scan_versions
from airledger.llm.shingles import SimilarityConfig
from airledger.llm.spans import format_spans
from airledger.llm.token_shards import read_token_shards, write_token_shards
from airledger.llm.tokens import Vocabulary
from airledger.llm.vectors import quantize_vector
from airledger.llm.whitening import fit_whitening, whiten
from airledger.scratch import scratch_folder
from airledger.storage import literal

QUALITY_THRESHOLD = 0.7
EMBEDDING_DIMENSION = 64
# Embeddings are quantized in steps of 1 / EMBEDDING_SCALE and shifted by an offset before whitening.
EMBEDDING_SCALE, WHITENING_OFFSET = 64, 1_000_000
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def load_shard_vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per base kind, a digest of those spans, and all spans formatted as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of PII and PII-disclosing terms in each document."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return _summarize_spans(sanitize(documents), ENTITY_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of secrets in each document, using a new ledger."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    spans_df = scan_versions(documents, scratch_folder(spark, "ledger"))
    return _summarize_spans(spans_df, [rule.kind for rule in BASE_RULES])


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filters."""
    return evaluate_repetition(read_corpus_table(spark, data_dir), keep=["doc_id"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token IDs."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir), load_packing_vocabulary()
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(checksummed).select(*PIECE_COLUMNS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir)
    model = fit_languages(documents.filter(~is_held_out()))
    predictions = identify_languages(documents, model, ["doc_id"])
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return find_near_duplicate_components(read_corpus_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-aligned item."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = F.get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        best_match["item_id"].alias("item_id"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training split's labels."""
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    weights = fit_classifier(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return score_quality(documents, weights, ["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's position and checksum."""
    shard_dir = scratch_folder(spark, "tokens")
    write_token_shards(
        read_corpus_table(spark, data_dir), shard_dir, load_shard_vocabulary()
    )
    tokens_df = read_token_shards(spark, shard_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by MinHash at 80% word-bigram similarity and flag the ones to keep."""
    return find_minhash_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=2, percent=80)
    )


def _read_quantized_embeddings(
    spark: SparkSession, data_dir: str, offset: int = 0
) -> DataFrame:
    vector = quantize_vector(F.col("embedding"), EMBEDDING_SCALE, offset).alias(
        "vector"
    )
    return read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_vectors(
        _read_quantized_embeddings(spark, data_dir), EMBEDDING_DIMENSION
    )
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").cast("bigint").alias("cluster_inertia"),
        F.lit(clustering.clusters.agg(F.sum("inertia")).first()[0])
        .cast("bigint")
        .alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "digest"
        ),
    )
    # Safe to broadcast: there is only one row per centroid.
    return clustering.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.col("digest").alias("centroid_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per whitened component of each embedding, with the fit statistics.

    `deviation` is exactly n^2 times the squared distance from the mean, or null on 64-bit overflow.
    """
    vectors = _read_quantized_embeddings(spark, data_dir, WHITENING_OFFSET)
    model = fit_whitening(vectors)
    n = F.lit(model.n).cast("bigint")
    sums = F.lit(list(model.sums)).cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "vector", sums, lambda x, total: F.try_multiply(n, x) - total
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    whitened_df = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "value")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(variance_ratios, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
