"""Write a corpus as shards of token IDs, and read back all or selected documents.

A dataset is a folder containing `shards/` (see `seekable`) and `manifest/`, a Parquet table that
lists the shards in order. Each task attempt writes uniquely named files. The manifest is written
last and lists only successful attempts, so executor loss leaves at most orphaned files.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, chunks
from airledger.llm.columns import text_or_empty
from airledger.llm.seekable import ShardReader, ShardWriter
from airledger.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    CachingEncoder,
    Vocabulary,
    make_encoder_provider,
)
from airledger.scratch import materialize
from airledger.storage import create_file, literal, open_file, qualify_path
from airledger.tasks import get_default_parallelism, repartition_exactly

SHARD_BYTES = 256 * 2**20

_MAX_SHARD_DOCUMENTS = 1_000_000
_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DOCUMENT_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def _write_partition(
    batches: Batches,
    folder: str,
    get_encoder: Callable[[], CachingEncoder],
    shard_bytes: int,
) -> Iterator[dict]:
    documents = (
        document
        for chunk in chunks(batches, ENCODE_BYTES)
        for document in zip(
            chunk["doc_id"].to_pylist(), get_encoder().encode(chunk["text"])
        )
    )
    prefix = f"{TaskContext.get().partitionId():08d}"
    attempt_id = uuid.uuid4().hex
    for shard_index, first_document in enumerate(documents):
        filename = f"{prefix}-{shard_index:06d}-{attempt_id}.zst"
        with create_file(f"{folder}/shards/{filename}") as file:
            writer = ShardWriter(file, get_encoder().largest_id)
            for doc_id, token_ids in chain([first_document], documents):
                writer.add(doc_id, np.frombuffer(token_ids, ID_TYPE))
                if (
                    writer.n_bytes >= shard_bytes
                    or writer.n_documents >= _MAX_SHARD_DOCUMENTS
                ):
                    break
            writer.finish()
        yield {
            "file": filename,
            "first_doc_id": first_document[0],
            "last_doc_id": doc_id,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and write shards in ascending `doc_id` order.

    Returns the manifest, where `start` is each shard's global token offset. Fails if `folder`
    already contains a manifest.

    Null or empty text is encoded as just the EOS token. Rows with a null `doc_id` sort first, and
    rows with duplicate IDs are all kept, ordered by text hash. Other columns are ignored. Empty
    input produces a dataset with no shards. Each document is one frame, regardless of length.
    """
    spark = documents_df.sparkSession
    folder, get_encoder = qualify_path(spark, folder), make_encoder_provider(
        spark, vocabulary
    )

    def write_shards(batches: Batches) -> Batches:
        int_fields = dict.fromkeys(
            ["first_doc_id", "last_doc_id", "n_documents", "n_tokens"], "int64"
        )
        schema = pa.schema({"file": "string", **int_fields})
        for shard in _write_partition(batches, folder, get_encoder, shard_bytes):
            yield pa.RecordBatch.from_pylist([shard], schema)

    texts_df = documents_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(sorted_df.mapInArrow(write_shards, _SHARD_SCHEMA))
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards_df.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        literal(f"{folder}/manifest")
    )


def _read_document_batches(
    reader: ShardReader, frame_indices: Iterable[int], token_offset: int
) -> Batches:
    rows, batch_bytes = [], 0
    for i in frame_indices:
        ids = reader.ids(i).astype(ID_TYPE)
        rows.append(
            (reader.doc_id(i), token_offset + reader.starts[i], len(ids), ids.tobytes())
        )
        batch_bytes += ids.nbytes
        if batch_bytes >= ENCODE_BYTES:
            yield pa.record_batch(list(zip(*rows)), _DOCUMENT_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _DOCUMENT_ARROW_SCHEMA)


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only `doc_ids`, as rows of `doc_id`, `start`, `n_tokens` and `ids`.

    `ids` holds little-endian uint32 token IDs. Shards whose `doc_id` range contains no requested ID
    are skipped, and only the requested frames are decompressed. A checksum mismatch fails the job.
    """
    folder = qualify_path(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            frame_indices = range(shard["n_documents"])
            if requested_ids is not None:
                min_id = shard["first_doc_id"]
                max_id = shard["last_doc_id"]
                ids_in_range = (
                    requested_ids[:0]
                    if max_id is None
                    else requested_ids[requested_ids <= max_id]
                )
                ids_in_range = (
                    ids_in_range
                    if min_id is None
                    else ids_in_range[ids_in_range >= min_id]
                )
                if not len(ids_in_range):
                    continue
            with open_file(f"{folder}/shards/{shard['file']}") as file:
                reader = ShardReader(file)
                if requested_ids is not None:
                    frame_indices = chain.from_iterable(
                        map(reader.numbers_of, ids_in_range)
                    )
                yield from _read_document_batches(reader, frame_indices, shard["start"])

    manifest_df = read_manifest(spark, folder)
    n_tokens = manifest_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_tasks = max(
        get_default_parallelism(manifest_df), n_tokens * ID_TYPE.itemsize // SHARD_BYTES
    )
    return repartition_exactly(manifest_df, "file", tasks=n_tasks).mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )
