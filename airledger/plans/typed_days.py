"""Load CSV uploads with differing headers into one typed Parquet dataset partitioned by date."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from airledger.csv_format import SOURCE_FILE_COLUMN
from airledger.functions.cell_types import try_cast_cell, infer_narrowest_type
from airledger.functions.text import column
from airledger.problems import report_problems, require_same_count
from airledger.scratch import materialize, scratch_folder, temporary_tables
from airledger.sinks.folders import date_in, write_partitions
from airledger.sources.csv_objects import deduplicate_column_names, position_of
from airledger.sources.csv_scan import scan_columns
from airledger.sources.inspection import inspect_files
from airledger.sources.objects import filter_data_objects, list_objects, objects_below
from airledger.storage import (
    literal,
    qualify_path,
    read_marker,
    require_disjoint_paths,
    write_marker,
)
from airledger.tables import POLLUTION, Feed, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TypedLoad:
    """Load result: `types` by header name, dataset counts, and the files `left_out` with reasons."""

    types: dict[str, str]
    rows: int
    files: int
    null_dates: int
    left_out: DataFrame


def _stored_names(types: dict[str, str]) -> list[str]:
    return deduplicate_column_names(list(types), taken=[SOURCE_FILE_COLUMN, "date"])


def _scan_cells(
    files: DataFrame, names: list[str], feed: Feed
) -> tuple[DataFrame, list[Column]]:
    """Return the files' rows, including the feed's time column, and a string Column per name."""
    aliases = [f"cell_{index}" for index in range(len(names))]
    rows = scan_columns(files, [feed.time_column, *names])
    return rows.toDF(feed.time_column, *aliases, SOURCE_FILE_COLUMN), list(
        map(F.col, aliases)
    )


def _infer_types(files: DataFrame, feed: Feed) -> dict[str, str]:
    """Infer the narrowest type of each named column except `date`, in header order."""
    headers = files.select(F.posexplode("header").alias("place", "name"))
    positions = (
        headers.filter(~F.col("name").isin("", "date"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    names = [name for name, _ in sorted(positions.collect(), key=lambda row: row[::-1])]
    if not names:
        return {}
    rows, cells = _scan_cells(files, names, feed)
    values = rows.select(F.posexplode(F.array(*cells)).alias("number", "cell"))
    inferred_types = dict(
        values.groupBy("number").agg(infer_narrowest_type(F.col("cell"))).collect()
    )
    return {
        name: inferred_types.get(index, "string") for index, name in enumerate(names)
    }


def _typed_rows(files: DataFrame, types: dict[str, str], feed: Feed) -> DataFrame:
    def cast_or_raise(cell: Column, name: str) -> Column:
        message = F.concat(
            SOURCE_FILE_COLUMN,
            F.lit(f" has a value of {name} that is no {types[name]}"),
        )
        return F.coalesce(
            try_cast_cell(cell, types[name]), F.when(cell != "", F.raise_error(message))
        )

    rows, cells = _scan_cells(files, list(types), feed)
    column_specs = zip(cells, types, _stored_names(types))
    typed_columns = [
        cast_or_raise(cell, name).alias(alias) for cell, name, alias in column_specs
    ]
    return rows.select(*typed_columns, SOURCE_FILE_COLUMN, feed.date().alias("date"))


def write_typed_days(
    objects: DataFrame, feed: Feed, target_root: str, schema: str | None = None
) -> TypedLoad:
    """Cast the rows of the CSV `objects` and write them to `date=` partitions of `target_root`.

    Each file is parsed with its own header. A column gets the first of bigint, double, boolean and
    timestamp that fits its values in all files, falling back to string. Schema inference costs an
    extra pass over the rows. To skip it, pass `schema` as Spark DDL using the header names; a value
    that cannot be cast then fails the job. A name that differs from another only in case gets an
    extra `_`.

    Files that aren't UTF-8 or lack the feed's time column are skipped and listed in
    `_audit/left_out`. Rows with a null date get their own partition. A rerun overwrites only the
    partitions that it writes.
    """
    spark = objects.sparkSession
    root = qualify_path(spark, target_root)
    skip_reason = F.when(~F.col("is_utf8"), "not_utf8").when(
        position_of(feed.time_column) < 0, f"no_{feed.time_column}"
    )
    with temporary_tables():
        inspected = inspect_files(
            filter_data_objects(objects), number_rows=False, line_check="whole"
        )
        checked_files = inspected.withColumn("reason", skip_reason)
        valid_files = checked_files.filter(F.isnull("reason"))
        if schema is None:
            types = _infer_types(valid_files, feed)
        else:
            types = {
                f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
            }
        log.info("%s: the columns are %s", feed.name, types)
        written = write_partitions(
            _typed_rows(valid_files, types, feed), root, "date", format="parquet"
        )
        invalid_files = checked_files.dropna(subset="reason").select(
            "object_key", "reason"
        )
        skipped_files = materialize(invalid_files, f"{root}/_audit/left_out")
    days = [day and day.isoformat() for day in written.days]
    write_marker(f"{root}/_audit/load", {"types": types, "days": days})
    report_problems(skipped_files, "files left out", strict=False)

    counts = (
        F.count("*"),
        F.count_distinct(SOURCE_FILE_COLUMN),
        F.count_if(F.isnull("date")),
    )
    load = TypedLoad(
        types, *read_typed_days(spark, root).agg(*counts).first(), skipped_files
    )
    require_same_count(root, written.rows, load.rows)
    log.info(
        "%d rows from %d files, %d without a date",
        load.rows,
        load.files,
        load.null_dates,
    )
    return load


def type_uploads(
    spark: SparkSession,
    feed: Feed,
    source_root: str,
    target_root: str,
    schema: str | None = None,
) -> TypedLoad:
    """Run `write_typed_days` on all files under `source_root`, recursively."""
    require_disjoint_paths(
        qualify_path(spark, source_root), qualify_path(spark, target_root)
    )
    with temporary_tables():
        return write_typed_days(
            list_objects(spark, source_root), feed, target_root, schema
        )


def _read_last_load(root: str) -> dict:
    if (metadata := read_marker(f"{root}/_audit/load")) is None:
        raise FileNotFoundError(f"{root} holds no typed dataset")
    return metadata


def read_typed_days(spark: SparkSession, target_root: str) -> DataFrame:
    """Read only the partitions written by the latest `write_typed_days` run."""
    root = qualify_path(spark, target_root)
    metadata = _read_last_load(root)
    types = StructType.fromDDL(
        ", ".join(
            f"c {data_type}"
            for data_type in [*metadata["types"].values(), "string", "date"]
        )
    )
    names = [*_stored_names(metadata["types"]), SOURCE_FILE_COLUMN, "date"]
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, types)]
    )
    days = [day and datetime.date.fromisoformat(day) for day in metadata["days"]]
    return spark.read.schema(schema).parquet(literal(root)).filter(date_in(days))


def profile_typed_days(spark: SparkSession, target_root: str) -> DataFrame:
    """Count rows, non-null values and distinct values per date and column of a typed dataset."""
    types = _read_last_load(qualify_path(spark, target_root))["types"]

    def to_canonical_string(name: str, data_type: str) -> Column:
        """Cast to string, normalizing -0.0 and using epoch micros to avoid ambiguous local times."""
        if data_type == "timestamp":
            return F.unix_micros(column(name)).cast("string")
        return (column(name) + 0.0 if data_type == "double" else column(name)).cast(
            "string"
        )

    values = F.array(
        *map(to_canonical_string, _stored_names(types), types.values())
    ).cast("array<string>")
    cells = read_typed_days(spark, target_root).select(
        "date", F.posexplode(values).alias("number", "value")
    )
    profile = cells.groupBy("date", "number").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    label_columns = [
        F.get(F.lit(list(labels)).cast("array<string>"), "number").alias(name)
        for name, labels in (("column_name", types), ("data_type", types.values()))
    ]
    return profile.select(
        "date", *label_columns, "row_count", "value_count", "distinct_count"
    )


def build_typed_day_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bucket's pollution files as typed date partitions and profile the result."""
    output = output or scratch_folder(spark, "typed-days")
    objects = objects_below(
        read_table(spark, data_dir, "stored_objects"), POLLUTION.name
    )
    write_typed_days(objects, POLLUTION, output)
    return profile_typed_days(spark, output)
