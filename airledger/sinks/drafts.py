"""Staged text files that tasks write under unique names and commit only when complete.

A retried or failed task therefore never leaves a partial or duplicate file. Commits run on the
executors without involving the driver, regardless of the number of files.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.storage import infer_codec, create_file, exists, publish

_PART_SCHEMA = """
    object_key string, first_row_no bigint, draft string, line_count bigint, flag_count bigint
"""


def _run_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of consecutive lines from the same file."""
    keys = batch["object_key"]
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    not_consecutive = np.diff(batch["row_no"].to_numpy()) != 1
    return np.flatnonzero(np.concatenate([[True], key_changed | not_consecutive]))


def _iter_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, int, pa.Buffer]]:
    """Iterate over runs as (object key, first row number, line count, flag count, content)."""
    starts = _run_starts(batch)
    lines = batch["line"].cast(pa.large_binary())
    bounds = np.append(starts, len(batch))
    _, offsets, content = lines.buffers()
    run_offsets = np.frombuffer(offsets, np.int64)[lines.offset + bounds].tolist()
    return zip(
        batch["object_key"].take(starts).to_pylist(),
        batch["row_no"].take(starts).to_pylist(),
        np.diff(bounds).tolist(),
        np.add.reduceat(batch["flag"].to_numpy(), starts).tolist(),
        (content[start:stop] for start, stop in zip(run_offsets, run_offsets[1:])),
    )


def _write_parts(
    batches: Iterator[pa.RecordBatch], folder: str, heading: bytes
) -> Iterator[pa.RecordBatch]:
    parts, stream, expected_next = [], None, None
    for batch in filter(len, batches):
        for key, row_no, line_count, flag_count, content in _iter_runs(batch):
            if (key, row_no) != expected_next:
                if stream:
                    stream.close()
                staged_path = f"{folder}/{uuid.uuid4().hex}"
                stream = create_file(staged_path, infer_codec(key))
                stream.write(heading)
                part = {"object_key": key, "first_row_no": row_no, "draft": staged_path}
                parts.append(part | {"line_count": 0, "flag_count": 0})
            stream.write(content)
            parts[-1]["line_count"] += line_count
            parts[-1]["flag_count"] += flag_count
            expected_next = (key, row_no + line_count)
        if len(parts) > 1:
            yield pa.RecordBatch.from_pylist(parts[:-1])
            del parts[:-1]
    if stream:
        stream.close()
        yield pa.RecordBatch.from_pylist(parts)


def write_staged_parts(
    lines: DataFrame, folder: str, flag: Column, heading: str = ""
) -> DataFrame:
    """Stage a file in `folder` for each run of lines with one `object_key` and consecutive `row_no`.

    Each file starts with `heading`. Returns one row per file with its `first_row_no`, `line_count`
    and `flag_count`, the number of lines where `flag` is true. Files are written lazily, when the
    result is evaluated.
    """
    terminated_line = F.concat(F.coalesce("line", F.lit("")), F.lit("\n")).alias("line")
    lines = lines.select(
        "object_key", "row_no", terminated_line, flag.cast("int").alias("flag")
    )
    write_fn = partial(_write_parts, folder=folder, heading=heading.encode())
    return lines.mapInArrow(write_fn, _PART_SCHEMA)


def commit_staged_file(staged_path: str, target: str) -> None:
    """Move a staged file to `target`, unless an earlier task attempt already committed it."""
    try:
        publish(staged_path, target)
    except FileNotFoundError:
        if not exists(target):
            raise
