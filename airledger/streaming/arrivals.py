"""File stream source and helpers shared by all streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airledger.csv_format import READ_OPTIONS
from airledger.functions.keys import input_file_key
from airledger.functions.times import HOUR_SECONDS
from airledger.operators.readings import upload_delay, with_time_columns
from airledger.scratch import temporary_tables
from airledger.sinks.batches import append_batch
from airledger.sources.csv_objects import read_incoming_splits, with_cells
from airledger.sources.inspection import SPLIT_BYTES, split_incoming_files
from airledger.storage import literal, qualify_path
from airledger.tables import Feed

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

MAX_DELAY_SECONDS = 48 * HOUR_SECONDS

# By default Spark ignores files modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "1000000d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _parse_raw_uploads(splits_df: DataFrame, cell_schema: StructType) -> DataFrame:
    """Parse raw uploads with the batch jobs' CSV parser. A header mismatch fails the stream."""
    column_names = [name.lower() for name in cell_schema.names]
    header_schema = ", ".join(f"c{i} string" for i in range(len(column_names) + 1))
    expected_header = F.struct(*map(F.lit, [*column_names, None])).cast(
        f"struct<{header_schema}>"
    )
    header_matches = (
        F.from_csv(F.lower("record"), header_schema, READ_OPTIONS) == expected_header
    )
    header_error = F.raise_error(
        F.concat("object_key", F.lit(f" has another header than {column_names}"))
    )
    is_data_row = (
        F.when(F.col("row_no") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    typed_columns = [
        F.get("cells", i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(cell_schema)
    ]
    parsed_df = with_cells(
        read_incoming_splits(splits_df, ["uploaded_at"]).filter(is_data_row),
        [len(column_names)],
    )
    return parsed_df.select(
        *typed_columns, F.col("object_key").alias("file_key"), "uploaded_at"
    )


@dataclass(frozen=True)
class Arrivals:
    """A streaming source over one feed's input directory. Files must appear atomically.

    Every file is read once, regardless of its age or arrival order.

    format: 'parquet' for landed readings with `file_key`, `line_no` and `uploaded_at`, or 'csv'
        for raw uploads, whose path and modification time become `file_key` and `uploaded_at`.
    cell_schema: DDL schema of raw uploads, in column order. Defaults to the feed's.
    batch_bytes: maximum input size per micro-batch.
    every: trigger interval, such as '1 minute'. If unset, process the available files and stop.
    split_bytes: raw uploads larger than this are split and read by multiple tasks.
    """

    feed: Feed
    folder: str
    format: str = "parquet"
    cell_schema: str | None = None
    batch_bytes: int = 64 * 2**30
    every: str | None = None
    split_bytes: int = SPLIT_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        input_dir = qualify_path(spark, self.folder)
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.batch_bytes,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        if self.format == "parquet":
            return reader.schema(self.feed.schema).parquet(literal(input_dir))
        files_df = (
            reader.format("binaryFile").schema(_FILE_SCHEMA).load(literal(input_dir))
        )
        file_key = input_file_key(input_dir)
        files_df = files_df.select(
            file_key.alias("object_key"),
            F.concat(F.lit(f"{input_dir}/"), file_key).alias("uri"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("uploaded_at"),
        )
        cell_schema = StructType.fromDDL(self.cell_schema or self.feed.cell_schema)
        return _parse_raw_uploads(
            split_incoming_files(files_df, self.split_bytes), cell_schema
        )

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def start_batches(
        self, stream_df: DataFrame, handler: BatchHandler, checkpoint_dir: str
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                handler(batch_df, batch_id)

        return self.start(
            stream_df.writeStream.foreachBatch(process_with_cleanup), checkpoint_dir
        )

    def start_on_time(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        output: str,
        checkpoint_name: str,
    ) -> StreamingQuery:
        """Call `handler` with each batch's readings that were uploaded within 48 hours.

        Other rows are quarantined in `untimely` with a `reason`. Routing uses each row's own upload
        time, and both outputs are written before the batch commits, so every row ends up in exactly
        one of them.
        """
        reason = (
            F.when(F.col("reading_time").isNull(), "undated")
            .when(upload_delay() < 0, "early")
            .when(upload_delay() > MAX_DELAY_SECONDS, "late")
        )
        stream_df = self.read(spark)

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                untimely_df = batch_df.dropna(subset="reason").select(
                    *stream_df.columns, "reason"
                )
                append_batch(untimely_df, f"{output}/untimely", batch_id)
                handler(batch_df.filter(F.isnull("reason")), batch_id)
            finally:
                batch_df.unpersist()

        classified_df = with_time_columns(stream_df).withColumn("reason", reason)
        return self.start_batches(
            classified_df, route_batch, f"{output}/progress/{checkpoint_name}"
        )


def _log_batch_progress(query: StreamingQuery, last_batch_id: int) -> int:
    """Log progress for the batches after `last_batch_id` and return the last logged batch ID."""
    for progress in query.recentProgress:
        if progress.batchId <= last_batch_id or "addBatch" not in progress.durationMs:
            continue
        last_batch_id = progress.batchId
        metrics = [row.asDict() for row in progress.observedMetrics.values()]
        log.info(
            "%s, batch %d: %d rows %s",
            query.name or query.id,
            last_batch_id,
            progress.numInputRows,
            metrics or "",
        )
    return last_batch_id


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for a job's queries to end, logging each batch. If one fails, stop all and raise."""
    last_batch_ids = dict.fromkeys(queries, -1)
    try:
        while last_batch_ids:
            for query in list(last_batch_ids):
                terminated = query.awaitTermination(1)
                last_batch_ids[query] = _log_batch_progress(
                    query, last_batch_ids[query]
                )
                if terminated:
                    del last_batch_ids[query]
    finally:
        for query in queries:
            query.stop()
