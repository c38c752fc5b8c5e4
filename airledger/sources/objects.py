"""List objects in storage and read requested objects as text.

An object table has `object_key` (the path relative to the root), `size_bytes`, `modified_at`, and
either a `uri` to open or an inline `body`. Functions that take an object table accept both forms.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.functions.keys import normalize_prefix, key_date, rebase_key, skip_reason
from airledger.operators.lookup import Lookup
from airledger.problems import report_problems
from airledger.scratch import materialize_with_metrics
from airledger.storage import (
    exists,
    list_directory,
    resolve_file_system,
    glob_to_regex,
    pattern_root,
    qualify_path,
)
from airledger.tasks import Records, map_records, repartition_exactly

FOLDER_BUDGET = 64
# Inline metadata for up to this many objects in the query plan, as a table write would dominate.
FEW_OBJECTS = 20_000

_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp"


def _expand_folders(entries: Records, root: str, budget: int) -> Records:
    """List up to `budget` folders per entry, breadth-first, and yield the rest unexpanded.

    A folder is an entry without a size, whose key is empty or ends with a slash. Entries are
    yielded as they are found, so task memory doesn't grow with the size of a folder.
    """
    for entry in entries:
        queue = [entry["object_key"]]
        for prefix in queue:
            for name, size, mtime in list_directory(f"{root}/{prefix}".rstrip("/")):
                if size is not None:
                    yield {
                        "object_key": prefix + name,
                        "size_bytes": size,
                        "modified_at": mtime,
                    }
                elif len(queue) < budget:
                    queue.append(f"{prefix}{name}/")
                else:
                    yield {"object_key": f"{prefix}{name}/"}


def _create_listing_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    return spark.createDataFrame(pa.Table.from_pylist(entries, schema))


def list_objects(
    spark: SparkSession,
    root: str,
    below: Sequence[str] | None = None,
    budget: int = FOLDER_BUDGET,
) -> DataFrame:
    """Recursively list the files in `root`, or in its subfolders `below`, as an object table.

    Listing runs in rounds. A task expands at most `budget` folders per input folder, and the rest
    are repartitioned for the next round, so a large tree is listed in parallel at any depth.
    The first round runs on the driver unless it finds more than `FEW_OBJECTS` entries.
    """
    root = qualify_path(spark, root)
    if not exists(root):
        raise FileNotFoundError(f"{root} does not exist")
    start_folders = [""] if below is None else [f"{folder}/" for folder in below]
    start_folders = [{"object_key": prefix} for prefix in start_folders]
    expand = partial(_expand_folders, root=root, budget=budget)
    is_folder = F.isnull("size_bytes")
    initial_entries = list(islice(expand(start_folders[:1]), FEW_OBJECTS + 1))
    initial_entries = (
        start_folders
        if len(initial_entries) > FEW_OBJECTS
        else initial_entries + start_folders[1:]
    )
    entries = _create_listing_df(spark, initial_entries)
    listings = [entries.where(~is_folder)]
    folders = entries.where(is_folder).select("object_key")
    pending_count = sum("size_bytes" not in entry for entry in initial_entries)
    while pending_count:
        partitioned = (
            repartition_exactly(folders, "object_key") if pending_count > 1 else folders
        )
        entries, counts = materialize_with_metrics(
            map_records(partitioned, expand, _LISTING_SCHEMA),
            folders=F.count_if(is_folder),
        )
        listings.append(entries.where(~is_folder))
        folders = entries.where(is_folder).select("object_key")
        pending_count = counts["folders"]
    files = reduce(DataFrame.union, listings)
    return files.withColumn("uri", F.concat(F.lit(f"{root}/"), "object_key"))


def list_objects_at(spark: SparkSession, path: str) -> DataFrame:
    """List the data files at `path`, which may be a file, a folder or a glob pattern."""
    path = qualify_path(spark, path)
    root = pattern_root(path)
    file_system, fs_path = resolve_file_system(root)
    info = file_system.get_file_info(fs_path)
    if info.is_file:
        entry = {
            "object_key": info.base_name,
            "size_bytes": info.size,
            "modified_at": info.mtime,
        }
        return _create_listing_df(spark, [entry]).withColumn("uri", F.lit(root))
    objects = filter_data_objects(list_objects(spark, root))
    if root == path:
        return objects
    objects = objects.where(
        F.col("object_key").rlike(glob_to_regex(path[len(root) + 1 :]))
    )
    if objects.isEmpty():
        raise FileNotFoundError(f"no file matches {path}")
    return objects


def objects_below(bucket: DataFrame, folder: str) -> DataFrame:
    """Return the objects under `folder` in a bucket table, with keys relative to that folder."""
    key = F.col("object_key")
    return bucket.where(key.startswith(normalize_prefix(folder))).select(
        rebase_key(key, folder, "").alias("object_key"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        "modified_at",
        "body",
    )


def filter_data_objects(objects: DataFrame) -> DataFrame:
    """Return candidate CSV objects, excluding folder markers and Parquet, hidden or empty files."""
    return objects.where(skip_reason(F.col("object_key"), F.col("size_bytes")).isNull())


def describe_objects(
    objects: DataFrame, input_folder: str, output_folder: str
) -> DataFrame:
    """Return the skip reason, path date and output key for each object in `input_folder`."""
    full_key = rebase_key(F.col("object_key"), "", input_folder)
    reason = skip_reason(full_key, F.col("size_bytes"))
    return objects.select(
        full_key.alias("object_key"),
        "size_bytes",
        reason.alias("skip_reason"),
        key_date(full_key).alias("path_date"),
        F.when(
            reason.isNull(), rebase_key(F.col("object_key"), "", output_folder)
        ).alias("output_key"),
    )


def _open_requested(keys: Records, root: str) -> Records:
    for request in keys:
        key = request["object_key"]
        # Prevent path traversal: a key must not escape the root.
        if "\0" in key or {"", ".", ".."} & set(key.removesuffix("/").split("/")):
            continue
        file_system, path = resolve_file_system(f"{root}/{key}")
        file_type = file_system.get_file_info(path).type
        if key.endswith("/") and file_type == FileType.Directory:
            yield {"object_key": key, "body": b""}
        elif file_type == FileType.File:
            with file_system.open_input_file(path) as file:
                yield {"object_key": key, "body": file.read()}


def read_texts(
    requests: DataFrame, bucket: DataFrame | str, strict: bool = False
) -> DataFrame:
    """Return the full object content for each distinct request, decoded as strict UTF-8.

    `bucket` is a root folder or a table of `object_key` and `body`. Keys are deduplicated so each
    object is read once. `outcome` is 'ok', 'missing' or 'not_utf8'; the last two are reported by
    key, and fail the run if `strict` is set.
    """
    requests = requests.select("request_id", "object_key").distinct()
    keys = requests.select("object_key").dropna().distinct()
    if isinstance(bucket, DataFrame):
        matched = Lookup.of(keys).attach(bucket, "object_key", "left_semi")
    else:
        read_bodies = partial(
            _open_requested, root=qualify_path(requests.sparkSession, bucket)
        )
        matched = map_records(
            repartition_exactly(keys, "object_key"),
            read_bodies,
            "object_key string, body binary",
        )

    content = F.try_validate_utf8(F.col("body").cast("string"))
    texts = matched.select("object_key", content.alias("content")).withColumn(
        "outcome", F.when(F.col("content").isNull(), "not_utf8").otherwise("ok")
    )
    results = (
        Lookup.of(texts).attach(requests, "object_key").fillna("missing", ["outcome"])
    )
    failures = (
        results.where(F.col("outcome") != "ok")
        .select("object_key", "outcome")
        .distinct()
    )
    report_problems(failures, "objects that could not be read", strict)
    return results.select("request_id", "object_key", "outcome", "content")
