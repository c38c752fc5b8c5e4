"""Parse raw uploads into the typed tables of readings used by reports and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import decimal_number
from airledger.scratch import materialize
from airledger.sources.csv_objects import read_columns
from airledger.sources.inspection import readable_files
from airledger.sources.objects import objects_below
from airledger.tables import POLLUTION, Feed, read_table


def parse_uploads(objects: DataFrame, feed: Feed) -> DataFrame:
    """Parse `objects` into one row per data line, with `file_key`, `line_no` and `uploaded_at`.

    Columns are matched by name, ignoring case and order. Missing columns and non-numeric
    measurements become null.
    """
    files = readable_files(objects).withColumn(
        "header", F.transform("header", lambda name: F.lower(name))
    )
    return read_columns(files, feed.cells, carry=["modified_at"]).select(
        F.col("object_key").alias("file_key"),
        F.col("row_no").alias("line_no"),
        F.col("modified_at").alias("uploaded_at"),
        *feed.labels,
        *[decimal_number(F.col(name)).alias(name) for name in feed.numbers],
    )


def land_pollution_bucket(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the bucket's pollution data with the `pollution_readings` schema."""
    objects = objects_below(
        read_table(spark, data_dir, "stored_objects"), POLLUTION.name
    )
    return materialize(parse_uploads(objects, POLLUTION), output)
