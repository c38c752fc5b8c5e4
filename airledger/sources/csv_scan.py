"""Scan CSV files with Spark's built-in reader.

`scan_columns` and `Uploads` read device uploads. Normal-sized files with consistent LF or CRLF line
endings use Spark's reader, which supports column pruning. That reader cannot split a file and may
lose cells or rows with other line endings, so the remaining files fall back to `read_records`,
which uses the same parser. Both paths produce identical values.

`scan_csv`, `scan_export` and `scan_tree` read files written by this package.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.csv_format import JOB_COLUMNS, READ_OPTIONS, SOURCE_FILE_COLUMN
from airledger.functions.keys import is_two_levels_down, input_file_key
from airledger.functions.text import column, is_bigint, is_decimal
from airledger.problems import report_problems
from airledger.session import setting
from airledger.sources.csv_objects import (
    deduplicate_column_names,
    position_of,
    read_records,
)
from airledger.sources.inspection import SPLIT_BYTES, inspect_files
from airledger.sources.objects import list_objects, list_objects_at
from airledger.sources.records import CRLF
from airledger.storage import literal, pattern_root, qualify_path

# Spark's reader builds its file index on the driver and each scan adds a branch to the query plan,
# so cap both files and scans. These limits affect how a file is read, never the result.
MOST_SCANNED_FILES = 500_000
MOST_SCANS = 8

# By default, Spark launches one file-listing task per input path.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File names that Spark's reader skips, or that Hadoop misreads as having a URI scheme.
_UNSCANNABLE_NAME = r"/(?:[_.][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\z"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = False,
    delimiter: str = ",",
) -> DataFrame:
    """Read a CSV file, directory or glob with headers. A mismatched header fails the scan.

    Columns are strings unless `schema` is given or `infer_types` is set. Inference requires a
    second pass, and a single unexpected value can change the type of a whole column.
    """
    reader = spark.read.options(
        **READ_OPTIONS, enforceSchema=False, inferSchema=infer_types
    )
    path = qualify_path(spark, path)
    is_glob = pattern_root(path) != path
    return reader.csv(path if is_glob else literal(path), schema, sep=delimiter)


def scan_export(
    spark: SparkSession,
    path: str,
    schema: str,
    delimiter: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read strings and numbers like `scan_csv`, splitting files above `split_bytes` across tasks.

    Spark's reader would use a single task per file, because cells may contain line breaks.
    """
    objects = list_objects_at(spark, path)
    if objects.filter(F.col("size_bytes") > split_bytes).isEmpty():
        return scan_csv(spark, path, schema, delimiter=delimiter)
    fields = StructType.fromDDL(schema)
    files = inspect_files(
        objects,
        split_bytes,
        check_encoding=False,
        keep_bodies=False,
        number_rows=False,
        delimiter=delimiter,
    )
    invalid = files.filter(F.col("header") != F.lit(fields.names)).select(
        "object_key", "header"
    )
    report_problems(invalid, f"files whose header is not {fields.names}", strict=True)
    rows = read_records(files, width=len(fields), delimiter=delimiter).filter(
        F.col("row_no") > 0
    )
    return rows.select(
        *(
            F.get("cells", i).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(fields)
        )
    )


def scan_tree(
    spark: SparkSession, root: str, schema: str, key_column: str = SOURCE_FILE_COLUMN
) -> DataFrame:
    """Recursively read CSV files under `root`, adding each row's source file as `key_column`."""
    root = qualify_path(spark, root)
    reader = spark.read.options(
        **READ_OPTIONS, enforceSchema=False, recursiveFileLookup=True
    )
    rows = reader.csv(literal(root), schema)
    return rows.withColumn(key_column, input_file_key(root))


def _strip_trailing_cr(cell: Column) -> Column:
    """Strip the CR that Spark's reader leaves when a CRLF line's last cell is badly quoted."""
    return F.when(cell.endswith("\r"), F.rtrim(cell, F.lit("\r"))).otherwise(cell)


def _scan_group(
    spark: SparkSession, root: str, positions: list[int], line_sep: str, uris: list[str]
) -> DataFrame:
    schema = ", ".join(f"c{i} string" for i in range(max([0, *positions]) + 1))
    reader = spark.read.options(
        **READ_OPTIONS, lineSep=line_sep, recursiveFileLookup=True
    )
    with setting(spark, _LISTING_TASKS, spark.sparkContext.defaultParallelism):
        rows = reader.csv(list(map(literal, uris)), schema)
    cells = [
        F.col(f"c{i}") if i >= 0 else F.lit(None).cast("string") for i in positions
    ]
    cells = map(_strip_trailing_cr, cells) if line_sep == CRLF else cells
    return rows.select(*cells, input_file_key(root))


def _scan_groups(files: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return one scan per group with equal `positions` and `line_sep`, and the remaining files."""
    if "uri" not in files.columns:
        return [], files
    uri, scans, file_budget = F.col("uri"), [], MOST_SCANNED_FILES
    is_scannable = F.isnotnull("line_sep") & ~uri.rlike(_UNSCANNABLE_NAME)
    root = F.left(uri, F.length(uri) - F.length("object_key") - 1)
    for _ in range(MOST_SCANS):
        if not (
            group := files.filter(is_scannable)
            .select(root, "positions", "line_sep")
            .first()
        ):
            break
        in_group = (
            is_scannable & (root == group[0]) & (F.col("positions") == F.lit(group[1]))
        )
        in_group &= F.col("line_sep") == group[2]
        uris = [
            row.uri for row in files.filter(in_group).select(uri).take(file_budget + 1)
        ]
        if len(uris) > file_budget:
            break
        scans.append(_scan_group(files.sparkSession, *group, uris))
        files, file_budget = files.filter(~in_group), file_budget - len(uris)
    return scans, files


def _scan_positions(
    files: DataFrame, positions: Column | list[int], names: Sequence[str]
) -> DataFrame:
    """Read the cells at `positions` from each inspected file's data rows, plus `_input_file`."""
    dfs, remaining = _scan_groups(
        files.withColumn("positions", F.lit(positions).cast("array<int>"))
    )
    if not dfs or not remaining.isEmpty():
        if isinstance(positions, list):
            records = read_records(remaining, width=max(positions, default=0) + 1)
        else:
            records = read_records(
                remaining, ["positions"], F.array_max("positions") + 1
            )
            positions = F.col("positions")
        cells = [F.get("cells", positions[index]) for index in range(len(names))]
        dfs.append(records.filter(F.col("row_no") > 0).select(*cells, "object_key"))
    return reduce(DataFrame.union, [df.toDF(*names, SOURCE_FILE_COLUMN) for df in dfs])


def scan_columns(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read the columns in `names` from inspected files as strings, followed by the file's key.

    Columns are resolved against each file's own header, and missing ones are null. Unlike
    `read_columns`, this doesn't number rows, so files with a `line_sep` can use Spark's reader.
    """
    positions = F.array(*map(position_of, names))
    return _scan_positions(
        files, positions, deduplicate_column_names(names, taken=[SOURCE_FILE_COLUMN])
    )


def two_level_objects(objects: DataFrame) -> DataFrame:
    """Return the non-empty objects matching the glob `root/*/*`."""
    return objects.filter(
        is_two_levels_down(F.col("object_key")) & (F.col("size_bytes") > 0)
    )


@dataclass(frozen=True)
class Uploads:
    """Inspected files validated to share the same header."""

    files: DataFrame
    header: list[str]

    @classmethod
    def of(
        cls,
        objects: DataFrame,
        usual_header: list[str],
        split_bytes: int = SPLIT_BYTES,
        uniform_line_ends: bool = False,
    ) -> "Uploads":
        """Inspect the objects, raising an error that lists any files with mismatched headers.

        `usual_header` is the fallback when there are no files. Files are checked for mixed line
        endings before being passed to Spark's reader. Set `uniform_line_ends` to skip that extra
        read when each file's line endings are known to be consistent.
        """
        files = inspect_files(
            objects,
            split_bytes,
            check_encoding=False,
            keep_bodies="body" in objects.columns,
            number_rows=False,
            line_check="start" if uniform_line_ends else "whole",
        ).filter(F.size("header") > 0)
        (header,) = files.select("header").first() or [usual_header]
        if not files.filter(
            F.col("header") != F.lit(header).cast("array<string>")
        ).isEmpty():
            header_counts = files.groupBy("header").count()
            expected = header_counts.orderBy(F.desc("count"), "header").first().header
            invalid = files.filter(F.col("header") != F.lit(expected)).select(
                "object_key", "header"
            )
            report_problems(
                invalid, f"files whose header is not {expected}", strict=True
            )
        return cls(files, header)

    @cached_property
    def file_count(self) -> int:
        """The number of files with data rows."""
        return self.files.filter(F.isnotnull("first_row")).count()

    @property
    def columns(self) -> list[str]:
        """Column names, deduplicated against each other and the columns that jobs add."""
        return deduplicate_column_names(self.header, taken=JOB_COLUMNS)

    @property
    def spellings(self) -> dict[str, str]:
        """The original name of each renamed column, unless it exactly matches a job column."""
        pairs = zip(self.columns, self.header)
        return {
            name: original
            for name, original in pairs
            if original not in (name, *JOB_COLUMNS)
        }

    def rows(self) -> DataFrame:
        """Read the data rows as string `columns`, with the source file key in `_input_file`."""
        return _scan_positions(self.files, list(range(len(self.header))), self.columns)


def scan_two_levels(
    spark: SparkSession,
    root: str,
    usual_header: list[str],
    split_bytes: int = SPLIT_BYTES,
) -> tuple[DataFrame, int]:
    """Read `root/*/*` as strings with `_input_file`, and count the files that have data rows."""
    uploads = Uploads.of(
        two_level_objects(list_objects(spark, root)), usual_header, split_bytes
    )
    return uploads.rows(), uploads.file_count


def cast_columns(df: DataFrame, types: str | None) -> DataFrame:
    """Cast string columns to a Spark DDL schema, or infer numeric types if `types` is 'infer'.

    Inference requires an extra pass. A value that cannot be cast to a declared type fails the job.
    """
    if types is None:
        return df
    if types != "infer":
        fields = StructType.fromDDL(types)
        return df.withColumns({f.name: column(f.name).cast(f.dataType) for f in fields})
    checks = {"bigint": is_bigint, "double": is_decimal}
    names = [name for name, dtype in df.dtypes if dtype == "string"]
    aggs = [
        F.array(*(F.bool_and(check(column(name))) for check in checks.values()))
        for name in names
    ]
    casts = {
        name: column(name).cast(list(checks)[passed.index(True)])
        for name, passed in zip(names, df.agg(*aggs).first())
        if True in passed
    }
    return df.withColumns(casts)
