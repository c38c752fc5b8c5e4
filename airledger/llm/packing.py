"""Pack tokenized documents into fixed-length training sequences with little padding."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.text import column
from airledger.llm.batches import Batches, chunks
from airledger.llm.columns import pack_row_struct, columns_except, text_or_empty
from airledger.llm.packing_plan import Layout, plan_layouts
from airledger.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    Vocabulary,
    make_encoder_provider,
)
from airledger.scratch import materialize

CONTEXT_LENGTH = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it only if it exceeds `window`.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and
    `ids` (little-endian uint32). Null or empty text yields only the EOS token. Each row is treated
    as a separate document, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    get_encoder = make_encoder_provider(documents.sparkSession, vocabulary)
    id_size = ID_TYPE.itemsize

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in chunks(batches, ENCODE_BYTES):
            pieces = []
            for row_index, ids in enumerate(get_encoder().encode(chunk["text"])):
                doc_tokens = len(ids) // id_size
                for start in range(0, doc_tokens, window):
                    piece = ids[start * id_size : (start + window) * id_size]
                    pieces.append(
                        (row_index, start, len(piece) // id_size, doc_tokens, piece)
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([chunk["doc_id"].take(row_indices), *columns], names)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def _slots(layouts: list[Layout], window: int) -> pa.Table:
    """Build a table mapping each layout run to a rank range among the pieces of its length."""
    slots = []
    next_rank = [0] * (window + 1)
    first_sequence = 0
    for runs, count in layouts:
        offset = 0
        for length, times in runs:
            end_rank = next_rank[length] + count * times
            slots.append(
                (length, next_rank[length], end_rank, times, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + length * times
        first_sequence += count
    return pa.table(list(np.array(slots, np.int64).reshape(-1, 6).T), _SLOT_COLUMNS)


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each piece a zero-based `rank` among the pieces of the same length.

    To avoid skew on common lengths, the n pieces of a length are salted into about sqrt(n) buckets
    (`lane`). This keeps both the per-bucket ranking and the running total of bucket sizes cheap.
    """
    bucket_counts = [math.isqrt(count) + 1 for count in histogram.tolist()]
    bucket_counts = pa.table(
        {"length": np.arange(len(bucket_counts)), "lanes": bucket_counts}
    )
    salted = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(bucket_counts)), "length"
    )
    salted = salted.withColumn("lane", F.pmod("order", "lanes"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = bucket_sizes.select(
        "length", "lane", rank_offset.alias("before")
    ).hint("merge")
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("order")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )


def place_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Assign each row a contiguous, zero-based `sequence_id` and an `offset` in that sequence.

    Only the `length` histogram is collected to the driver; see `plan_layouts` for `depth` and
    `bins`. Other columns pass through, and duplicate rows get distinct positions. Empty input
    returns no rows. Raises ValueError if a length is null or outside 1 to `window`.
    """
    sort_key = F.xxhash64(
        *map(column, columns_except(pieces, _PLACEMENT_COLUMNS))
    ).alias("order")
    materialized = materialize(
        pieces.select(pack_row_struct(pieces, _PLACEMENT_COLUMNS), "length", sort_key)
    )
    histogram = np.zeros(window + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length between 1 and {window}")

    layouts = plan_layouts(histogram, depth, bins)
    slots = pieces.sparkSession.createDataFrame(_slots(layouts, window))
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    placed = _rank_within_length(materialized, histogram).join(
        F.broadcast(slots), join_condition
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign them to sequences with `place_pieces`."""
    return place_pieces(split_into_pieces(documents, vocabulary, window), window)


def assemble_sequences(
    placed_pieces: DataFrame,
    pad_id: int,
    window: int = CONTEXT_LENGTH,
    pad_all: bool = False,
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `window`, and per-piece `doc_ids` and `lengths`.

    Sequences whose length is a power of two can be batched as is, so they are padded only when
    `pad_all` is set.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    length = F.aggregate(
        "pieces.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    padded_length = F.when(
        (F.bit_count(length) == 1) & F.lit(not pad_all), length
    ).otherwise(window)
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
