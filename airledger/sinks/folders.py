"""Datasets with Hive-style `name=value` partitions, written as CSV with a header by default.

Rows with no partition value go to a default partition, which reads back as null. Dates have low
cardinality, so Spark's writer commits date partitions from the driver. Any other column may have
millions of values, so its partitions are committed by tasks.
"""

import csv
import datetime
import io
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airledger.csv_format import NULL_PARTITION_VALUE, WRITE_OPTIONS
from airledger.functions.text import column
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize_with_metrics, temporary_tables
from airledger.session import setting, concurrent_partition_writers
from airledger.sinks.drafts import write_staged_parts, commit_staged_file
from airledger.storage import (
    TempDirectory,
    list_directory,
    make_directory,
    qualify_path,
)
from airledger.tasks import Records, map_records, get_default_parallelism

# Characters that Spark escapes as %XX in partition folder names.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
# An open text writer uses little memory, unlike a Parquet writer, which buffers a whole row group.
_MAX_OPEN_TEXT_FILES = 64
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class WriteResult:
    """Metrics from `write_partitions`. `days` lists the dates written, if partitioned by date."""

    rows: int
    null_dates: int
    days: list[datetime.date | None]


@dataclass(frozen=True)
class _WriteTarget:
    root: str
    by: Sequence[str]
    append: bool
    format: str
    spellings: Mapping[str, str]
    gzip: bool

    def spelled(self, names: Sequence[str]) -> list[str]:
        return [self.spellings.get(name, name) for name in names]


def _commit_from_driver(rows: DataFrame, target: _WriteTarget) -> WriteResult:
    """Write with Spark's writer, collecting metrics in the write tasks to avoid double counting."""
    partition_date = F.when(F.lit(target.by[0] == "date"), F.struct("date"))
    observation = Observation()
    rows = rows.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.collect_set(partition_date).alias("days"),
    )
    output_cols = target.spelled(rows.columns)
    partition_cols = target.spelled(target.by)
    has_name_collision = sum(
        name.lower() in map(str.lower, partition_cols) for name in output_cols
    ) > len(partition_cols)
    case_sensitive = setting(rows.sparkSession, "spark.sql.caseSensitive", "true")
    concurrent_writers = concurrent_partition_writers(
        rows.sparkSession, _MAX_OPEN_TEXT_FILES
    )
    is_csv = target.format == "csv"
    with case_sensitive if has_name_collision else nullcontext(), (
        concurrent_writers if is_csv else nullcontext()
    ):
        writer = rows.toDF(*output_cols).write.partitionBy(*partition_cols)
        writer = writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic")
        writer = writer.options(**_GZIP_OPTIONS) if target.gzip else writer
        writer.save(
            target.root, target.format, mode="append" if target.append else "overwrite"
        )
    metrics = observation.get
    return WriteResult(
        metrics["rows"], metrics["null_dates"], [date for (date,) in metrics["days"]]
    )


def partition_folder_name(name: str, value: str) -> str:
    """Return Spark's escaped `name=value` folder name. An empty value maps to the null partition."""
    escape = partial(_ESCAPED.sub, lambda match: f"%{ord(match[0]):02X}")
    return f"{escape(name)}={escape(value) or NULL_PARTITION_VALUE}"


def _commit_partitions(
    folders: Records, root: str, by: str, stem: str, append: bool
) -> Records:
    """Commit each partition's staged files, unless an overwrite would leave stale files behind."""
    for partition in folders:
        uri = f"{root}/{partition_folder_name(by, partition['object_key'].removesuffix('/'))}"
        staged_files = {
            f"{stem}-{index:05}.csv": path
            for index, path in enumerate(partition["drafts"])
        }
        other_files = (
            entry.name
            for entry in list_directory(uri)
            if entry.name not in staged_files
        )
        partition["is_published"] = append or all(
            name[0] in "_." for name in other_files
        )
        for name, staged_path in (
            staged_files.items() if partition["is_published"] else ()
        ):
            commit_staged_file(staged_path, f"{uri}/{name}")
        yield partition


def _write_partitions_from_tasks(
    rows: DataFrame, target: _WriteTarget, regroup: bool
) -> WriteResult:
    """Write CSV partitioned by one column without collecting its values to the driver.

    Files are numbered within each partition, so a rerun overwrites the previous ones. A partition
    falls back to Spark's writer only if it has extra files, because it has shrunk or was produced
    by another writer.
    """
    partition_col = {name.lower(): name for name in rows.columns}.get(
        target.by[0].lower(), target.by[0]
    )
    data_cols = [name for name in rows.columns if name != partition_col]
    header = io.StringIO()
    csv.writer(header).writerow(target.spelled(data_cols))
    key = F.concat_ws("", column(partition_col).cast("string"), F.lit("/"))
    line = F.to_csv(F.struct(*map(column, data_cols)), WRITE_OPTIONS)
    lines = rows.select(
        key.alias("object_key"), line.alias("line"), F.isnull("date").alias("flag")
    )
    lines = lines.hint("rebalance", "object_key") if regroup else lines
    lines = lines.sortWithinPartitions("object_key")
    lines = lines.withColumn("row_no", F.monotonically_increasing_id())

    stem = f"part-{uuid.uuid4().hex}" if target.append else "part"
    (name,) = target.spelled([partition_col])
    commit_fn = partial(
        _commit_partitions, root=target.root, by=name, stem=stem, append=target.append
    )
    with TempDirectory(make_directory(target.root), "_drafts") as staging_dir:
        parts = write_staged_parts(
            lines, staging_dir, F.col("flag"), header.getvalue()[:-2] + "\n"
        )
        partitions = parts.repartition(
            get_default_parallelism(parts), "object_key"
        ).groupBy("object_key")
        partitions = partitions.agg(
            F.sort_array(F.collect_list("draft")).alias("drafts"),
            F.sum("line_count").alias("lines"),
            F.sum("flag_count").alias("undated"),
        )
        schema = "object_key string, lines bigint, undated bigint, is_published boolean"
        partitions, metrics = materialize_with_metrics(
            map_records(partitions, commit_fn, schema),
            lines=F.sum("lines"),
            undated=F.sum("undated"),
            published=F.count_if("is_published"),
        )
    if metrics["published"] < metrics["rows"]:
        uncommitted = Lookup.of(
            partitions.filter("NOT is_published").select("object_key")
        )
        rows = uncommitted.attach(
            rows, key == column("left key"), "semi", object_key="left key"
        )
        _commit_from_driver(rows.hint("rebalance", column(partition_col)), target)
    return WriteResult(metrics["lines"] or 0, metrics["undated"] or 0, [])


def write_partitions(
    rows: DataFrame,
    root: str,
    *by: str,
    append: bool = False,
    regroup: bool = True,
    format: str = "csv",
    spellings: Mapping[str, str] | None = None,
    gzip: bool = False,
) -> WriteResult:
    """Write `rows` partitioned by the `by` columns, using dynamic partition overwrite by default.

    `rows` must have a `date` column. `regroup` rebalances first so that each partition gets a few
    evenly sized files; a skewed partition is still written by multiple tasks. `spellings` maps
    columns to header names, which may repeat or differ only in case. `gzip` compresses the output
    and is supported only for date partitions. The returned metrics need no extra pass.
    """
    if gzip and by[0] != "date":
        raise ValueError("only day folders can be compressed")
    target = _WriteTarget(
        qualify_path(rows.sparkSession, root), by, append, format, spellings or {}, gzip
    )
    if format == "csv" and len(by) == 1 and by[0] != "date":
        with temporary_tables():
            return _write_partitions_from_tasks(rows, target, regroup)
    return _commit_from_driver(rows.hint("rebalance", *by) if regroup else rows, target)


def date_in(days: list[datetime.date | None]) -> Column:
    """Build a predicate for rows whose `date` is in `days`, where None matches null dates."""
    matches_date = F.col("date").isin([day for day in days if day])
    return matches_date | F.col("date").isNull() if None in days else matches_date
