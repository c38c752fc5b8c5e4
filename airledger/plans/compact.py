"""Compact the small CSV files in date partitions into a few large Parquet files."""

import logging
import math
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.text import column
from airledger.problems import require_same_count
from airledger.scratch import materialize, temporary_tables
from airledger.sources.days import Days, day_folder_of
from airledger.storage import exists

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

# Approximate ratio of Parquet size to CSV size for readings.
_PARQUET_SIZE_RATIO = 0.15


@dataclass(frozen=True)
class CompactedDay:
    """A compacted partition, the keys of its Parquet `files`, and its input CSV file count."""

    folder: str
    row_count: int
    files: list[str]
    csv_files: int


def _parquet_sizes(files: DataFrame) -> dict[str, int]:
    """Collect Parquet file sizes by object key. Expect about one file per day or target size."""
    parquet_files = files.filter(F.col("object_key").endswith(".parquet"))
    return dict(parquet_files.select("object_key", "size_bytes").collect())


def _one_task_per_file(df: DataFrame, file_counts: dict) -> DataFrame:
    """Hash-partition each date's rows into one Spark partition per output file."""
    ranges, num_partitions = [], 0
    for day, count in file_counts.items():
        ranges += [F.lit(str(day)), F.lit([num_partitions, count])]
        num_partitions += count
    id_range = F.create_map(*ranges)[
        F.coalesce(F.col("date").cast("string"), F.lit(str(None)))
    ]
    partition_id = id_range[0] + F.pmod(F.hash(*map(column, df.columns)), id_range[1])
    return df.repartitionById(num_partitions, partition_id)


def _rows_per_day(df: DataFrame) -> dict:
    return dict(df.groupBy("date").count().collect())


def _compact(days: Days, schema: str, target_file_bytes: int) -> list[CompactedDay]:
    files = days.files()
    pending = materialize(days.uncompacted(files))
    stats = pending.groupBy(day_folder_of(F.col("object_key"))).agg(
        F.count("*"), F.sum("size_bytes")
    )
    folder_stats = {row[0]: row[1:] for row in stats.collect()}
    days = days.only([folder for folder in days.folders if folder.name in folder_stats])
    if not days.folders:
        return []

    struct = StructType.fromDDL(schema)
    old_sizes = _parquet_sizes(files)
    file_counts = {}
    for folder in days.folders:
        live_keys = folder.compaction["live"] if folder.compaction else []
        estimated_bytes = folder_stats[folder.name][1] * _PARQUET_SIZE_RATIO + sum(
            old_sizes[key] for key in live_keys
        )
        file_counts[folder.day] = max(1, math.ceil(estimated_bytes / target_file_bytes))
    df = days.read_compacted(struct).union(days.read_listed(pending, struct))
    writer = _one_task_per_file(df, file_counts).write.partitionBy("date")
    writer.mode("append").parquet(days.root)

    compaction_id = uuid.uuid4().hex
    files.select("object_key").write.parquet(
        f"{days.root}/_compactions/{compaction_id}"
    )
    new_keys = {folder.name: [] for folder in days.folders}
    for key in sorted(_parquet_sizes(days.files()).keys() - old_sizes.keys()):
        new_keys[key.partition("/")[0]].append(key)
    staged = [
        replace(
            folder,
            compaction={
                "name": compaction_id,
                "schema": schema,
                "live": new_keys[folder.name],
            },
        )
        for folder in days.folders
    ]
    input_counts = _rows_per_day(df)
    output_counts = _rows_per_day(days.only(staged).read_compacted(struct))
    compacted = []
    for folder in staged:
        uri = f"{days.root}/{folder.name}"
        row_count = input_counts.get(folder.day, 0)
        require_same_count(uri, row_count, output_counts.get(folder.day, 0))
        folder.switch_to(folder.compaction)
        csv_file_count = folder_stats[folder.name][0]
        compacted.append(
            CompactedDay(uri, row_count, new_keys[folder.name], csv_file_count)
        )
    return compacted


def compact_days(
    spark: SparkSession,
    root: str,
    schema: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactedDay]:
    """Compact every date partition with new CSV files. `schema` must match their column order.

    Parquet files are written to the same folders and their row counts validated before each
    partition is committed atomically, so `read_days` never sees a partial partition. A partition's
    completed runs are merged, with `run_no` kept as a column. A value that doesn't match its type
    fails the job. File listing is distributed, and the small files' names stay in DataFrames.
    """
    days = Days.at(spark, root)
    if exists(f"{days.root}/_spark_metadata"):
        raise ValueError(
            f"{days.root} belongs to a stream, whose own log decides what is read"
        )
    with temporary_tables():
        compacted = _compact(days, schema, target_file_bytes)
    log.info("compacted %d day folders", len(compacted))
    return compacted
