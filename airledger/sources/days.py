"""Shared reader for date-partitioned datasets, with or without incremental loads and compaction.

Each day's rows are stored as CSV files, directly in its `date=` directory or in `run_no=`
subdirectories. After compaction, a marker in the partition lists the Parquet files containing its
rows, and a table under `_compactions` lists the files they supersede. CSV files added after
compaction are also read. Any CSV file may be gzipped.
"""

import datetime
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airledger.csv_format import PARTITION_COLUMNS, NULL_PARTITION_VALUE, READ_OPTIONS
from airledger.functions.keys import is_hidden
from airledger.functions.text import column
from airledger.problems import UnusableInput
from airledger.sources.csv_objects import deduplicate_column_names
from airledger.sources.csv_scan import Uploads
from airledger.sources.objects import list_objects
from airledger.storage import (
    exists,
    list_names,
    literal,
    qualify_path,
    read_marker,
    write_marker,
)

_COMPACTION_MARKER = "_compacted"
_CSV_GLOB = "*.{csv,csv.gz}"


def read_finished_loads(root: str) -> dict:
    """Return a dataset's fully loaded `runs` and the `header` of their files."""
    return read_marker(f"{root}/_loads/finished", {"runs": [], "header": None})


def day_folder_of(key: Column) -> Column:
    """Extract the date partition directory name from an object key."""
    return F.substring_index(key, "/", 1)


def _extract_run_no(key: Column) -> Column:
    return F.regexp_extract(key, r"/run_no=(-?\d+)/", 1).try_cast("int")


@dataclass(frozen=True)
class DayFolder:
    """A `date=` partition. `compaction` holds the `live` files, their `schema` and a `name`."""

    root: str
    name: str
    compaction: dict | None

    @property
    def day(self) -> datetime.date | None:
        value = self.name.removeprefix("date=")
        return (
            None
            if value == NULL_PARTITION_VALUE
            else datetime.date.fromisoformat(value)
        )

    def switch_to(self, compaction: dict) -> None:
        """Atomically commit `compaction`, so its files are read instead of the superseded ones."""
        write_marker(f"{self.root}/{self.name}/{_COMPACTION_MARKER}", compaction)


@dataclass(frozen=True)
class Days:
    """Selected date partitions of the dataset at `root`. `runs` lists any completed runs."""

    spark: SparkSession
    root: str
    folders: list[DayFolder]
    runs: list[int]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        first: datetime.date | None = None,
        last: datetime.date | None = None,
    ) -> "Days":
        """Discover all partitions, or only those from `first` to `last` inclusive.

        Pruned partitions are never opened or listed.
        """
        root = qualify_path(spark, root)
        if not exists(root):
            raise FileNotFoundError(f"{root} does not exist")
        folders = [DayFolder(root, name, None) for name in list_names(root, "date=")]
        if first or last:
            first, last = first or datetime.date.min, last or datetime.date.max
            folders = [
                folder
                for folder in folders
                if folder.day and first <= folder.day <= last
            ]
        markers = [
            read_marker(f"{root}/{folder.name}/{_COMPACTION_MARKER}")
            for folder in folders
        ]
        folders = [
            replace(folder, compaction=marker)
            for folder, marker in zip(folders, markers)
        ]
        return cls(spark, root, folders, read_finished_loads(root)["runs"])

    def only(self, folders: list[DayFolder]) -> "Days":
        return replace(self, folders=folders)

    def _grouped(self, field: str) -> dict[str, list[DayFolder]]:
        """Group compacted partitions by a field of their compaction marker."""
        groups = defaultdict(list)
        for folder in self.folders:
            if folder.compaction:
                groups[folder.compaction[field]].append(folder)
        return groups

    def _united(self, dfs: list[DataFrame], columns: StructType) -> DataFrame:
        """Union `dfs`, selecting `columns`, `date` and, if the dataset has runs, `run_no`."""
        schema = self._schema(columns)
        casts = [column(field.name).cast(field.dataType) for field in schema]
        if not dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        rows = reduce(DataFrame.union, [df.select(*casts) for df in dfs])
        return rows.filter(F.col("run_no").isin(self.runs)) if self.runs else rows

    def _schema(self, columns: StructType) -> StructType:
        partition_schema = StructType.fromDDL(
            "date date, run_no int" if self.runs else "date date"
        )
        return StructType(columns.fields + partition_schema.fields)

    def files(self) -> DataFrame:
        """List the partitions' CSV and Parquet files on executors, excluding incomplete runs."""
        key = F.col("object_key")
        files = list_objects(
            self.spark, self.root, [folder.name for folder in self.folders]
        )
        is_finished = _extract_run_no(key).isNull() | _extract_run_no(key).isin(
            self.runs
        )
        return files.filter(
            key.rlike(r"\.(csv(\.gz)?|parquet)\z") & ~is_hidden(key) & is_finished
        )

    def superseded_files(self) -> DataFrame:
        """Return the `object_key` of each superseded file, which its owner can safely expire."""
        reader = self.spark.read.schema("object_key string")
        tables = [
            reader.parquet(literal(f"{self.root}/_compactions/{name}")).filter(
                day_folder_of(F.col("object_key")).isin(
                    [folder.name for folder in folders]
                )
            )
            for name, folders in self._grouped("name").items()
        ]
        empty_df = self.spark.createDataFrame([], "object_key string").limit(0)
        return reduce(DataFrame.union, tables, empty_df)

    def uncompacted(self, files: DataFrame) -> DataFrame:
        """Return the CSV files in `files` that have not been compacted."""
        csv_files = files.filter(F.col("object_key").rlike(r"\.csv(\.gz)?\z"))
        return csv_files.join(self.superseded_files(), "object_key", "anti")

    def read_compacted(self, columns: StructType) -> DataFrame:
        """Read the partitions' live Parquet files."""
        dfs = []
        for schema, folders in self._grouped("schema").items():
            keys = [key for folder in folders for key in folder.compaction["live"]]
            reader = self.spark.read.schema(self._schema(StructType.fromDDL(schema)))
            paths = [literal(f"{self.root}/{key}") for key in keys]
            dfs += (
                [reader.option("basePath", self.root).parquet(*paths)] if paths else []
            )
        return self._united(dfs, columns)

    def read_listed(self, files: DataFrame, columns: StructType) -> DataFrame:
        """Read the CSV files listed in `files`. A value that cannot be cast fails the job."""
        uploads = Uploads.of(files, columns.names, uniform_line_ends=True)
        names = deduplicate_column_names(uploads.header, taken=PARTITION_COLUMNS)
        if [name.lower() for name in names] != [name.lower() for name in columns.names]:
            raise UnusableInput(
                f"the files have the columns {uploads.header}, not {columns.names}"
            )
        if not uploads.file_count:
            return self._united([], columns)
        rows = uploads.rows().toDF(*columns.names, "object key")
        key = column("object key")
        day = F.nullif(
            F.substr(day_folder_of(key), F.lit(len("date=") + 1)),
            F.lit(NULL_PARTITION_VALUE),
        )
        return self._united(
            [rows.withColumns({"date": day, "run_no": _extract_run_no(key)})], columns
        )

    def _text_columns(self) -> StructType:
        if schemas := self._grouped("schema"):
            names = StructType.fromDDL(next(iter(schemas))).names
        else:
            header = (
                self._scan(None).drop(*PARTITION_COLUMNS).first()
                if self.folders
                else []
            )
            names = deduplicate_column_names(
                [name or "" for name in header], taken=PARTITION_COLUMNS
            )
        return StructType([StructField(name, StringType()) for name in names])

    def _scan(self, schema: StructType | None) -> DataFrame:
        """Scan the partitions' CSV files. Without a schema, headers are read as data rows."""
        reader = self.spark.read.options(**READ_OPTIONS, pathGlobFilter=_CSV_GLOB)
        reader = reader.option("basePath", self.root)
        paths = [literal(f"{self.root}/{folder.name}") for folder in self.folders]
        if schema is None:
            return reader.csv(paths, header=False)
        # Names suffixed during deduplication won't match the header, so resolve by position.
        by_position = any(name.endswith("_") for name in schema.names)
        return reader.csv(paths, schema, enforceSchema=by_position, mode="FAILFAST")

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all rows. `schema` lists the file columns in order; without it, they are strings."""
        columns = StructType.fromDDL(schema) if schema else self._text_columns()
        uncompacted = self.only(
            [folder for folder in self.folders if not folder.compaction]
        )
        compacted = self.only([folder for folder in self.folders if folder.compaction])
        dfs = [uncompacted._scan(self._schema(columns))] if uncompacted.folders else []
        if compacted.folders:
            late_files = compacted.uncompacted(compacted.files())
            dfs += [
                compacted.read_compacted(columns),
                compacted.read_listed(late_files, columns),
            ]
        return self._united(dfs, columns)


def read_days(
    spark: SparkSession,
    root: str,
    schema: str | None = None,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> DataFrame:
    """Read date partitions with their `date`. Setting `first` or `last` excludes null dates."""
    return Days.at(spark, root, first, last).read(schema)


def read_partitions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a whole dataset partitioned by any column. `schema` lists the file columns in order,
    then the partition columns. Compacted date partitions are read as in `read_days`.
    """
    days = Days.at(spark, root)
    if any(folder.compaction for folder in days.folders):
        fields = [
            f for f in StructType.fromDDL(schema) if f.name not in ("date", "run_no")
        ]
        return days.read(StructType(fields).toDDL())
    reader = spark.read.options(
        **READ_OPTIONS, enforceSchema=False, pathGlobFilter=_CSV_GLOB
    )
    return reader.csv(literal(root), schema)
