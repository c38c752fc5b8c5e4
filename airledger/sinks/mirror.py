"""Write files with exact names and row order, which Spark's built-in writers don't support."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import materialize, materialize_with_metrics
from airledger.sinks.drafts import write_staged_parts, commit_staged_file
from airledger.storage import TempDirectory, concat_files, qualify_path
from airledger.tasks import Records, map_records, get_default_parallelism

ROWS_PER_PART = 250_000


def _commit_files(files: Records, drafts: str, root: str) -> Records:
    for file in files:
        if file["drafts"]:
            staged_path = file["drafts"][0]
            if len(file["drafts"]) > 1:
                concat_files(
                    file["drafts"], staged_path := f"{drafts}/{uuid.uuid4().hex}"
                )
            commit_staged_file(staged_path, f"{root}/{file['object_key']}")
        yield file


def write_files(
    lines: DataFrame, root: str, in_order: bool = False, all_or_none: bool = False
) -> DataFrame:
    """Write each `line` to the file `object_key` under `root`, in ascending `row_no` order.

    Overwrites existing files and returns each `object_key` with its `line_count`. Large files are
    written as parts in parallel, then concatenated by one task. Set `in_order` to skip the shuffle
    when consecutive lines are already adjacent; the output is the same either way.

    A file with a null line is invalid: it is skipped and gets a null `line_count`. With
    `all_or_none`, any invalid file aborts the whole write and only the invalid files are returned.
    """
    root = qualify_path(lines.sparkSession, root)
    lines = lines.select("object_key", "row_no", "line")
    if not in_order:
        lines = lines.repartition(
            "object_key", F.floor(F.col("row_no") / ROWS_PER_PART)
        )
        lines = lines.sortWithinPartitions("object_key", "row_no")

    with TempDirectory(root, "_drafts") as staging_dir:
        parts = write_staged_parts(lines, staging_dir, flag=F.isnull("line"))
        sorted_parts = F.sort_array(F.collect_list(F.struct("first_row_no", "draft")))
        is_valid = F.sum("flag_count") == 0
        files = parts.repartition(get_default_parallelism(parts), "object_key").groupBy(
            "object_key"
        )
        files = files.agg(
            F.when(is_valid, F.sum("line_count")).alias("line_count"),
            F.when(is_valid, sorted_parts["draft"]).alias("drafts"),
        )
        if all_or_none:
            files, metrics = materialize_with_metrics(
                files, sound=F.count("line_count")
            )
            if metrics["sound"] < metrics["rows"]:
                return files.filter(F.isnull("line_count")).drop("drafts")
            files = files.repartition(get_default_parallelism(files), "object_key")
        commit_fn = partial(_commit_files, drafts=staging_dir, root=root)
        return materialize(
            map_records(files, commit_fn, "object_key string, line_count bigint")
        )
