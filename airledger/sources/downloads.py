"""Download CSV files from signed URLs. Query strings are secret, so URLs are never persisted."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import materialize, scratch_folder
from airledger.sources.http import Client, body_text, is_failed_response
from airledger.sources.inspection import SPLIT_BYTES, inspect_files
from airledger.storage import create_file

# Inactivity timeout for a download.
TIMEOUT_SECONDS = 20


def _inspect_and_validate(
    objects: DataFrame, required: Sequence[str], split_bytes: int
) -> DataFrame:
    """Inspect downloads as CSV, setting `problem` on failures or missing `required` columns."""
    cause = (
        F.format_string(" (%s)", "error") if "error" in objects.columns else F.lit("")
    )
    missing = F.array_except(F.lit(list(required)), "header")
    problem = (
        F.when(F.col("status").isNull(), F.concat(F.lit("no answer"), cause))
        .when(is_failed_response(), F.format_string("HTTP %d", "status"))
        .when(
            F.size(missing) > 0,
            F.format_string("header lacks %s", F.array_join(missing, ", ")),
        )
    )
    return inspect_files(objects, split_bytes, check_encoding=False).withColumn(
        "problem", problem
    )


def inspect_downloads(responses: DataFrame, required: Sequence[str]) -> DataFrame:
    """Inspect saved responses (`download_id`, `status`, `body`) and add a `problem` column."""
    # Discard error bodies, since they may echo the rejected signature.
    body = F.coalesce(F.when(~is_failed_response(), F.col("body")), F.lit(b""))
    objects = responses.drop("url").withColumns(
        {
            "object_key": F.col("download_id").cast("string"),
            "size_bytes": F.octet_length(body).cast("bigint"),
            "body": body,
        }
    )
    return _inspect_and_validate(objects, required, SPLIT_BYTES)


def _save_response(folder: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Stream a response to a new file, yielding the file's name and size instead of the body."""
    name = uuid.uuid4().hex
    with create_file(f"{folder}/{name}") as file:
        size = sum(map(file.write, chunks))
    yield f"{name} {size}".encode()


def download_csv(
    links: DataFrame,
    required: Sequence[str],
    client: Client,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Fetch each distinct (`download_id`, `url`) once, inspect it, and add a `problem` column.

    Responses are streamed to shared storage, so they are never fully buffered in memory and large
    files can then be read in parallel.
    """
    folder = scratch_folder(links.sparkSession, "downloads")
    requests = links.select("download_id", "url").distinct()
    responses = client.send(
        requests, TIMEOUT_SECONDS, "text/csv, */*", partial(_save_response, folder)
    )
    file_info = F.split(F.when(~is_failed_response(), body_text()), " ")
    objects = responses.select(
        "download_id",
        "status",
        "error",
        F.coalesce(file_info[0], F.col("download_id").cast("string")).alias(
            "object_key"
        ),
        F.coalesce(file_info[1].cast("bigint"), F.lit(0)).alias("size_bytes"),
        F.concat(F.lit(f"{folder}/"), file_info[0]).alias("uri"),
    )
    return _inspect_and_validate(materialize(objects), required, split_bytes)
