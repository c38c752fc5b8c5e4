"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, and the files survive executor loss. Work that is
expensive or has side effects, such as a remote service call, is therefore not recomputed.
"""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.storage import TempDirectory, literal, qualify_path
from airledger.tasks import get_default_parallelism

_temporary_folders: ContextVar[list[TempDirectory] | None] = ContextVar(
    "temporary", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return qualify_path(spark, root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return qualify_path(spark, sc.getCheckpointDir())


def persistent_scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder below `spark.checkpoint.dir` that `temporary_tables` leaves alone."""
    return TempDirectory(_shared_root(spark), label).uri


def own_scratch_folder(spark: SparkSession, label: str) -> TempDirectory:
    """A new folder below `spark.checkpoint.dir`, which its maker may remove early."""
    folder = TempDirectory(_shared_root(spark), label)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder below `spark.checkpoint.dir`."""
    return own_scratch_folder(spark, label).uri


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the scratch folders created inside the block and remove them on exit."""
    tracked_folders: list[TempDirectory] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `table` as Parquet, to a new scratch folder unless one is given, and read it back."""
    spark = table.sparkSession
    folder = folder or scratch_folder(spark, "table")
    table.write.mode("overwrite").parquet(folder)
    return spark.read.schema(table.schema).parquet(literal(folder))


def held_in_plan(table: DataFrame) -> DataFrame:
    """Collect a table known to be small into a local relation, so filters need no Spark job."""
    return table.sparkSession.createDataFrame(table.toArrow())


def materialize_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `table`, computing its row count (`rows`) and `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(
        table.observe(observation, F.count(F.lit(1)).alias("rows"), *metric_cols)
    )
    return materialized, observation.get


def split_into_batches(
    table: DataFrame, row_count: int, key: str, rows_per_wave: int
) -> list[DataFrame]:
    """Hash-partition a materialized table into batches of about `rows_per_wave` rows.

    Each batch reads only its own files, one per core. Even small rows can be expensive to process,
    and a single compact file would put all of that work on one task.
    """
    num_batches = math.ceil(row_count / rows_per_wave)
    if num_batches <= 1:
        return [table] * num_batches
    folder = scratch_folder(table.sparkSession, "waves")
    num_files = num_batches * min(get_default_parallelism(table), rows_per_wave)
    partitioned = table.repartitionById(
        num_files, F.pmod(F.xxhash64(key), num_files).cast("int")
    )
    partitioned = partitioned.withColumn("wave", F.pmod(F.xxhash64(key), num_batches))
    partitioned.write.partitionBy("wave").parquet(folder)
    reader = table.sparkSession.read.schema(partitioned.schema)
    materialized = reader.parquet(literal(folder))
    return [
        materialized.filter(F.col("wave") == i).drop("wave") for i in range(num_batches)
    ]
