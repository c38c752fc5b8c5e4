"""Append-only Parquet tables written by streaming micro-batches."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import utc_day
from airledger.storage import exists, literal, qualify_path


def append_batch(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch by overwriting its own partition, so a replay after a restart is idempotent."""
    batch_df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_appended(
    spark: SparkSession, folder: str, schema: str, up_to: int | None = None
) -> DataFrame:
    """Read the rows written to `folder` so far by `append_batch` or Spark's built-in file sink.

    If `up_to` is given, batches with a higher ID are excluded.
    """
    if not exists(qualify_path(spark, folder)):
        return spark.createDataFrame([], schema)
    if up_to is None:
        return spark.read.schema(schema).parquet(literal(folder)).drop("day", "batch")
    df = spark.read.schema(f"{schema}, batch bigint").parquet(literal(folder))
    return df.filter(F.col("batch") <= up_to).drop("batch")


@dataclass(frozen=True)
class DayPartitionedLog:
    """An append-only log partitioned by the UTC day of `reading_time` for partition pruning."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> list[datetime.date]:
        """Append a batch and return the days written. A replay overwrites its own partitions."""
        partitioned = batch_df.withColumns(
            {"day": utc_day(F.col("reading_time")), "batch": F.lit(batch_id)}
        )
        observation = Observation()
        partitioned = partitioned.hint("rebalance", "day").observe(
            observation, F.collect_set("day").alias("days")
        )
        writer = partitioned.write.partitionBy("day", "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )
        return observation.get["days"]

    def added_by(self, batch_id: int, days: Iterable[datetime.date]) -> DataFrame:
        """Read the rows that batch `batch_id` wrote for `days`."""
        return self._read(days, F.col("batch") == batch_id)

    def before(self, batch_id: int, days: Iterable[datetime.date]) -> DataFrame:
        """Read the rows that earlier batches wrote for `days`, without listing other partitions."""
        return self._read(days, F.col("batch") < batch_id)

    def _read(self, days: Iterable[datetime.date], batch_filter: Column) -> DataFrame:
        root = qualify_path(self.spark, self.folder)
        paths = [f"{root}/day={day}" for day in sorted(set(days))]
        paths = [literal(path) for path in paths if exists(path)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, day date, batch bigint")
        df = reader.option("basePath", root).parquet(*paths)
        return df.filter(batch_filter).drop("day", "batch")
