"""Inventory and validation reports for a bucket of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.cell_types import infer_narrowest_type
from airledger.functions.keys import rebase_key
from airledger.plans.enrich import check_files
from airledger.problems import report_problems
from airledger.sources.csv_objects import count_rows, read_columns, read_records
from airledger.sources.csv_scan import two_level_objects
from airledger.sources.inspection import inspect_files, readable_files
from airledger.sources.objects import (
    filter_data_objects,
    describe_objects,
    objects_below,
    read_texts,
)
from airledger.tables import read_table

INPUT_FOLDER = "pollution"
OUTPUT_FOLDER = "enriched"
EXPECTED_COLUMNS = ("name", "time_nano", "time_date", "location_name", "pm25", "pm10")


def _pollution_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects_below(read_table(spark, data_dir, "stored_objects"), INPUT_FOLDER)


def _with_full_keys(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "object_key", rebase_key(F.col("object_key"), "", INPUT_FOLDER)
    )


def list_input_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each object in the bucket's pollution folder with its skip reason or output key."""
    return describe_objects(
        _pollution_objects(spark, data_dir), INPUT_FOLDER, OUTPUT_FOLDER
    )


def read_objects_as_text(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the full text of each requested object, or the reason it could not be read."""
    requests = read_table(spark, data_dir, "object_requests")
    return read_texts(requests, read_table(spark, data_dir, "stored_objects"), strict)


def check_two_level_headers(
    objects: DataFrame, expected_header: str, strict: bool = False
) -> DataFrame:
    """Validate the headers of a partition job's input files, adding `row_count` for matching files.

    Mismatched files are reported by name, and fail the run if `strict`.
    """
    files = inspect_files(two_level_objects(objects), check_encoding=False)
    header_matches = F.col("header_line") == expected_header
    mismatched = files.filter(~header_matches)
    report_problems(
        mismatched.select("object_key", "header_line"),
        "files with another header",
        strict,
    )
    row_counts = count_rows(files.filter(header_matches))
    return row_counts.select(
        "object_key", F.lit(True).alias("header_ok"), "row_count"
    ).union(mismatched.select("object_key", F.lit(False), F.lit(None)))


def scan_two_level_folders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the bucket's pollution files against the expected header."""
    objects = _pollution_objects(spark, data_dir)
    return _with_full_keys(
        check_two_level_headers(objects, ",".join(EXPECTED_COLUMNS), strict)
    )


def read_mixed_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expected columns and `firmware` from the bucket's pollution files as strings."""
    names = [*EXPECTED_COLUMNS, "firmware"]
    files = readable_files(_pollution_objects(spark, data_dir))
    combined = read_columns(files, names, keep_others=True)
    return _with_full_keys(combined.select("object_key", "row_no", *names))


def check_enrichable(objects: DataFrame, strict: bool = False) -> DataFrame:
    """Return each data file's `column_count` and any `problem` that prevents enrichment."""
    files = check_files(
        inspect_files(
            filter_data_objects(objects), keep_bodies=False, number_rows=False
        )
    )
    problems = files.filter(F.col("problem").isNotNull()).select(
        "object_key", "problem"
    )
    report_problems(problems, "files that cannot be enriched", strict)
    column_count = F.when(F.col("is_utf8"), F.size("header"))
    return files.select("object_key", column_count.alias("column_count"), "problem")


def check_required_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the bucket's pollution files for enrichment, without writing output."""
    return _with_full_keys(
        check_enrichable(_pollution_objects(spark, data_dir), strict)
    )


def column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each inspected file."""
    cells = read_records(files).select(
        "object_key", "row_no", F.posexplode_outer("cells").alias("index", "cell")
    )
    is_value = (F.col("row_no") > 0) & (F.col("cell") != "")
    column_stats = cells.groupBy(
        "object_key", (F.col("index") + 1).alias("position")
    ).agg(
        F.count_if(is_value).alias("value_count"),
        infer_narrowest_type(F.when(is_value, F.col("cell"))).alias("inferred_type"),
    )
    column_names = files.select(
        "object_key", F.posexplode("header").alias("index", "column_name")
    )
    return (
        column_names.withColumn("position", F.col("index") + 1)
        .join(column_stats, ["object_key", "position"])
        .select("object_key", "position", "column_name", "value_count", "inferred_type")
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each of the bucket's pollution files to reveal schema drift."""
    return _with_full_keys(
        column_types(readable_files(_pollution_objects(spark, data_dir)))
    )
