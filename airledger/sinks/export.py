"""Delimited exports for tools outside Spark."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.csv_format import WRITE_OPTIONS
from airledger.scratch import own_scratch_folder
from airledger.storage import (
    TempDirectory,
    create_file,
    concat_files,
    list_names,
    make_directory,
    publish,
    qualify_path,
)
from airledger.tasks import Records, map_records

_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _concat_parts(
    once: Records, sources: list[str], drafts: str, target: str
) -> Records:
    for row in once:
        parts = [
            f"{source}/{name}"
            for source in sources
            for name in list_names(source, "part-")
        ]
        concat_files(parts, staged_path := f"{drafts}/{uuid.uuid4().hex}")
        publish(staged_path, target)
        yield row


def export_csv(
    rows: DataFrame, folder: str, delimiter: str, single_file: bool = True
) -> None:
    """Overwrite `folder` with `rows` as delimited text with a header.

    With `single_file`, part files are written in parallel without a shuffle. One task then
    concatenates them, using the file system's native concat where available. Disable `single_file`
    for exports too large to be practical as one file.
    """
    options = WRITE_OPTIONS | {"sep": delimiter}
    if not single_file:
        rows.write.options(**options).csv(folder, mode="overwrite")
        return
    spark = rows.sparkSession
    folder = qualify_path(spark, folder)
    string_rows = rows.select(*[F.col(name).cast("string") for name in rows.columns])
    with own_scratch_folder(spark, "export") as parts_dir:
        header_dir = f"{parts_dir}/header"
        body_dir = f"{parts_dir}/body"
        string_rows.limit(0).write.options(**options).csv(header_dir)
        string_rows.write.options(**options).csv(body_dir, header=False)

        # A partitioned overwrite with no rows truncates the folder without creating a file.
        truncate_writer = (
            spark.range(0).withColumn("part", F.lit(0)).write.partitionBy("part")
        )
        truncate_writer = truncate_writer.options(
            **{"partitionOverwriteMode": "static", _SUCCESS_MARKER: False}
        )
        truncate_writer.csv(folder, mode="overwrite")
        with TempDirectory(folder, "_drafts") as staging_dir:
            target = f"{folder}/part-00000-{uuid.uuid4()}.csv"
            concat_fn = partial(
                _concat_parts,
                sources=[header_dir, body_dir],
                drafts=make_directory(staging_dir),
                target=target,
            )
            map_records(
                spark.range(1, numPartitions=1), concat_fn, "id bigint"
            ).collect()
    create_file(f"{folder}/_SUCCESS").close()
