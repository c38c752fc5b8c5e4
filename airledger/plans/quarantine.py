"""Quarantine readings that have no valid partition date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import matches_timestamp_pattern, is_digits
from airledger.problems import require_same_count
from airledger.scratch import scratch_folder
from airledger.session import concurrent_partition_writers
from airledger.storage import literal
from airledger.tables import FEEDS, Feed


def _quarantine_reason(feed: Feed) -> Column:
    """Return the reason a row's date could not be parsed."""
    raw_time = F.col(feed.time_column)
    is_well_formed = matches_timestamp_pattern(raw_time) | (
        is_digits(raw_time) & F.lit(feed.has_epoch_nanos)
    )
    return (
        F.when(raw_time.isNull() | (raw_time == ""), "missing")
        .when(is_well_formed, "impossible")
        .otherwise("format")
    )


def quarantine_undated(readings: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Write `readings`, in one pass, to `outcome=dated` and `outcome=quarantine` below `folder`.

    Returns the latter, with all their cells and a `reason`, once both add up to the input. A task
    writes each row as it comes, so its memory doesn't grow with its share of them.
    """
    is_undated = F.col("date").isNull()
    classified_df = readings.withColumn("date", feed.date()).withColumns(
        {
            "reason": F.when(is_undated, _quarantine_reason(feed)),
            "outcome": F.when(is_undated, "quarantine").otherwise("dated"),
        }
    )
    with concurrent_partition_writers(readings.sparkSession, folders=2):
        classified_df.write.partitionBy("outcome").mode("overwrite").parquet(folder)
    stored_df = readings.sparkSession.read.schema(classified_df.schema).parquet(
        literal(folder)
    )
    require_same_count(
        f"dated and quarantined {feed.name} rows", readings.count(), stored_df.count()
    )
    return stored_df.filter(F.col("outcome") == "quarantine").drop("outcome", "date")


def quarantine_undated_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine undated rows from all three feeds and return them with their raw timestamps."""
    output = output or scratch_folder(spark, "quarantine")
    rejected_dfs = [
        quarantine_undated(
            feed.read(spark, data_dir), feed, f"{output}/{feed.name}"
        ).select(
            F.lit(feed.name).alias("dataset"),
            "file_key",
            "line_no",
            F.col(feed.time_column).alias("raw_time"),
            "reason",
        )
        for feed in FEEDS.values()
    ]
    return reduce(DataFrame.union, rejected_dfs)
