"""Detect CSV headers and compute split boundaries for large files before loading any rows."""

import codecs
import csv
import io
import itertools
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import BinaryIO, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.problems import report_problems
from airledger.scratch import held_in_plan, materialize
from airledger.sources.objects import FEW_OBJECTS, filter_data_objects
from airledger.sources.records import (
    ANY_LINE_END,
    CRLF,
    LF,
    ONLY_LF,
    Spans,
    has_uniform_line_endings,
    find_record_ends,
)
from airledger.storage import (
    COMPRESSED_SUFFIXES,
    open_content,
    open_unbuffered,
    read_chunks,
)
from airledger.tasks import (
    Records,
    extended,
    map_records,
    get_default_parallelism,
    repartition_exactly,
    repartition_by_size,
)

# Files larger than this are split and read by multiple tasks.
SPLIT_BYTES = 64 * 2**20
# Bytes to read from a file's start to find its header, or a block's end to find a split boundary.
PEEK_BYTES = 8 * 2**10

# How much of a file to check for uniform line endings.
LineCheck = Literal["whole", "start"] | None

# Splits are smaller than the largest unsplit file so that they distribute evenly across tasks.
_SPLITS_PER_THRESHOLD = 8
_SPLITS_TYPE = "array<struct<start: bigint, stop: bigint, first_row_no: bigint>>"
_INSPECTION_FIELDS = f"""
    header array<string>, header_line string, first_row array<string>, line_sep string,
    is_utf8 boolean, head binary, has_more boolean, pieces {_SPLITS_TYPE}
"""
_OUTCOMES_FIELD = (
    "outcomes array<struct<cut: bigint, records: bigint, ends_quoted: boolean>>"
)
_BLOCK_SCHEMA = f"object_key string, size_bytes bigint, start bigint, is_utf8 boolean, {_OUTCOMES_FIELD}"


def _is_utf8(chunks: Iterable[bytes], is_whole: bool = True) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in chunks:
            decoder.decode(chunk)
        decoder.decode(b"", is_whole)
    except UnicodeDecodeError:
        return False
    return True


def _read_head(stream: BinaryIO, delimiter: str) -> dict:
    """Read enough of a file to parse its first two records and detect its line separator."""
    head, target_size = b"", PEEK_BYTES
    while True:
        head += stream.read(target_size - len(head))
        has_more = len(head) == target_size
        data = head.removeprefix(codecs.BOM_UTF8) + (b"" if has_more else b"\n")
        ends, in_quotes = find_record_ends(data, ANY_LINE_END, delimiter=delimiter)
        _, starts, stops = Spans.up_to(data, ends)
        if len(starts) >= 2 or not has_more:
            break
        target_size *= 2
    records = [data[start:stop] for start, stop in zip(starts[:2], stops[:2])]
    records += [data[ends[-1] + 1 if len(ends) else 0 : -1]] if in_quotes else []
    lines = [record.decode(errors="replace") for record in records[:2]]
    reader = csv.reader(lines, delimiter=delimiter)
    has_only_lf = b"\r" not in data or all(data[end] == ord("\n") for end in ends)
    has_only_crlf = not head.startswith(b"\n") and has_uniform_line_endings(CRLF, head)
    return {
        "head": head,
        "has_more": has_more,
        "line_sep": LF if has_only_lf else CRLF if has_only_crlf else None,
        "header_line": lines[0] if lines else "",
        "header": next(reader, []),
        "first_row": next(reader, None),
    }


def _read_rest(stream: BinaryIO, file: dict) -> Iterator[bytes]:
    """Yield the chunks after a file's head, clearing `line_sep` if any line ending differs."""
    last_byte = file["head"][-1:]
    for chunk in read_chunks(stream) if file["has_more"] else []:
        if file["line_sep"] and not has_uniform_line_endings(
            file["line_sep"], last_byte + chunk
        ):
            file["line_sep"] = None
        last_byte = chunk[-1:]
        yield chunk
    if last_byte == b"\r":
        file["line_sep"] = None


def _inspect(
    files: Records,
    check_encoding: bool,
    keep_heads: bool,
    line_check: LineCheck,
    delimiter: str = ",",
) -> Records:
    csv.field_size_limit(sys.maxsize)
    for file in files:
        uri = file.get("uri")
        with (
            open_content(uri) if uri else io.BytesIO(file.get("body") or b"")
        ) as stream:
            file |= _read_head(stream, delimiter)
            if not (line_check and uri) or file["is_large"]:
                file["line_sep"] = None
            remaining_chunks = _read_rest(stream, file)
            if not file["has_more"] or (check_encoding and not file["is_large"]):
                file["is_utf8"] = _is_utf8(
                    itertools.chain([file["head"]], remaining_chunks)
                )
            elif not _is_utf8([file["head"]], is_whole=False):
                file["is_utf8"] = False
            while (
                line_check == "whole"
                and file["line_sep"]
                and next(remaining_chunks, None)
            ):
                pass
        if not (keep_heads and uri):
            file |= {"head": None, "has_more": True}
        yield file if keep_heads else file | {"first_row": file["first_row"] and []}


def _read_block(file: BinaryIO, start: int, stop: int) -> tuple[bytes, int]:
    """Return the bytes from just before `start` up to `stop`, and their offset in the file.

    Both boundaries advance past any quotes so that a run of quotes never spans two blocks.
    """
    file.seek(max(start - 1, 0))
    data = file.read(stop - file.tell())
    while data.endswith(b'"') and (lookahead := file.read(PEEK_BYTES)):
        data += lookahead[: len(lookahead) - len(lookahead.lstrip(b'"')) + 1]
    trimmed = data.lstrip(b'"') if start else data.removeprefix(codecs.BOM_UTF8)
    return trimmed, max(start - 1, 0) + len(data) - len(trimmed)


def _block_is_utf8(file: BinaryIO, data: bytes, offset: int) -> bool:
    """Return whether a block is valid UTF-8, including characters that span its boundaries."""
    file.seek(max(offset - 3, 0))
    prefix = file.read(offset - file.tell())
    file.seek(offset + len(data))
    suffix = file.read(3)
    aligned_prefix = prefix.lstrip(bytes(range(0x80, 0xC0)))
    return _is_utf8([aligned_prefix, data, suffix], is_whole=len(suffix) < 3)


def _scan_with_quote_state(
    data: bytes, offset: int, line_ends: str, in_quotes: bool, delimiter: str
) -> dict:
    ends, ends_quoted = find_record_ends(data, line_ends, in_quotes, delimiter)
    return {
        "cut": offset + int(ends[-1]) + 1 if len(ends) else None,
        "records": len(Spans.up_to(data, ends).starts),
        "ends_quoted": ends_quoted,
    }


def _scan_blocks(
    blocks: Records, check_encoding: bool, number_rows: bool, delimiter: str = ","
) -> Records:
    """Find each block's last record boundary for both initial states: outside and inside quotes.

    If both agree on the block's tail, earlier bytes cannot affect the boundary and are read only
    to validate the encoding or count rows.
    """
    for block in blocks:
        tail_start = max(block["stop"] - PEEK_BYTES, block["start"])
        starts = (
            {block["start"]}
            if check_encoding or number_rows
            else {tail_start, block["start"]}
        )
        with open_unbuffered(block["uri"]) as file:
            for start in sorted(starts, reverse=True):
                data, offset = _read_block(file, start, block["stop"])
                unquoted_scan, quoted_scan = (
                    _scan_with_quote_state(
                        data, offset, block["line_ends"], in_quotes, delimiter
                    )
                    for in_quotes in (False, True)
                )
                if quoted_scan["cut"] and unquoted_scan["cut"] == quoted_scan["cut"]:
                    break
            is_utf8 = _block_is_utf8(file, data, offset) if check_encoding else None
        yield block | {"outcomes": [unquoted_scan, quoted_scan], "is_utf8": is_utf8}


def _merge_blocks(files: Records, number_rows: bool) -> Records:
    """Build each file's splits, propagating quote state to select each block's scan result."""
    for file in files:
        splits = [{"start": 0, "first_row_no": 0}]
        in_quotes = False
        for block in file["blocks"]:
            boundary, record_count, in_quotes = block["outcomes"][in_quotes].values()
            # Blank lines don't create a split, so the header is always row 0 of the first split.
            if record_count and boundary < file["size_bytes"]:
                row_no = (
                    splits[-1]["first_row_no"] + record_count
                    if number_rows
                    else boundary
                )
                splits[-1]["stop"] = boundary
                splits.append({"start": boundary, "first_row_no": row_no})
        splits[-1]["stop"] = file["size_bytes"]
        yield file | {"pieces": splits}


def _cut(
    large_files: DataFrame,
    block_bytes: int,
    check_encoding: bool,
    number_rows: bool,
    delimiter: str,
) -> DataFrame:
    """Compute the splits (`pieces`) of large files in parallel, optionally validating UTF-8."""
    step = F.lit(block_bytes).cast("bigint")
    starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, step)
    blocks = large_files.select(
        "object_key", "uri", "size_bytes", "line_ends", F.explode(starts).alias("start")
    ).withColumn("stop", F.least(F.col("start") + step, "size_bytes"))
    scan = partial(
        _scan_blocks,
        check_encoding=check_encoding,
        number_rows=number_rows,
        delimiter=delimiter,
    )
    scanned = map_records(repartition_by_size(blocks, step), scan, _BLOCK_SCHEMA)
    files = scanned.groupBy("object_key", "size_bytes").agg(
        F.bool_and("is_utf8").alias("is_utf8"),
        F.sort_array(F.collect_list(F.struct("start", "outcomes"))).alias("blocks"),
    )
    merge = partial(_merge_blocks, number_rows=number_rows)
    return map_records(
        files, merge, f"object_key string, is_utf8 boolean, pieces {_SPLITS_TYPE}"
    )


def _should_split(key: Column, size_bytes: Column, split_bytes: int) -> Column:
    """Return whether a file should be split. Compressed files are not splittable."""
    is_compressed = F.regexp_extract(key, r"\.\w+\z", 0).isin(*COMPRESSED_SUFFIXES)
    return (size_bytes > split_bytes) & ~is_compressed


def _scan_incoming_blocks(blocks: Records) -> Records:
    for block in blocks:
        yield from (
            [block] if block["start"] is None else _scan_blocks([block], False, False)
        )


def _merge_incoming_blocks(blocks: Records) -> Records:
    """Pass unsplit files through and merge the unordered blocks of large files into splits."""
    blocks_by_uri = defaultdict(list)
    for block in blocks:
        if block["start"] is None:
            yield block
        else:
            blocks_by_uri[block["uri"]].append(block)
    files = (
        group[0] | {"blocks": sorted(group, key=itemgetter("start"))}
        for group in blocks_by_uri.values()
    )
    for file in _merge_blocks(files, number_rows=False):
        yield from (file | split for split in file["pieces"])


def split_incoming_files(
    objects: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Distribute one row per large-file split across tasks, with `start`, `stop` and `first_row_no`.

    Unsplit files get one row with those columns null. Unlike `inspect_files`, this triggers no job
    and materializes nothing, so `objects` may be a stream. Only block metadata is shuffled.
    """
    size = F.col("size_bytes")
    step = F.lit(split_bytes // _SPLITS_PER_THRESHOLD).cast("bigint")
    is_large = _should_split(F.col("object_key"), size, split_bytes)
    bounds = F.transform(
        F.when(is_large, F.sequence(F.lit(0), size - 1, step)),
        lambda start: F.struct(
            start.alias("start"), F.least(start + step, size).alias("stop")
        ),
    )
    blocks = objects.select(
        "*", F.lit(ANY_LINE_END).alias("line_ends"), F.inline_outer(bounds)
    )
    num_partitions = get_default_parallelism(objects)
    extend_schema = partial(extended, blocks.schema)
    scanned = map_records(
        blocks.repartition(num_partitions),
        _scan_incoming_blocks,
        extend_schema(_OUTCOMES_FIELD),
    )
    splits = map_records(
        repartition_exactly(scanned, "uri"),
        _merge_incoming_blocks,
        extend_schema("first_row_no bigint"),
    )
    return splits.repartition(num_partitions)


def inspect_files(
    objects: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    check_encoding: bool = True,
    keep_bodies: bool = True,
    number_rows: bool = True,
    line_check: LineCheck = None,
    delimiter: str = ",",
) -> DataFrame:
    """Materialize an object table with the metadata needed to validate and read each file as CSV.

    Adds `header` (empty if there is none), `header_line`, `first_row` (null without data rows),
    `is_utf8`, `line_ends` (the line terminator characters) and, for large files, `pieces` (splits).

    check_encoding: validate every byte. Otherwise `is_utf8` is null unless the head determines it.
    keep_bodies: store the bodies, or the head of each file, to avoid fetching them again.
        Otherwise the field values of `first_row` are dropped too.
    number_rows: count the records of large files. Otherwise their row numbers are monotonically
        increasing but not consecutive.
    line_check: set `line_sep` for unsplit files with uniform LF or CRLF line endings, which
        Spark's reader supports. 'whole' scans every byte, in the same pass as any encoding check.
        'start' checks only the first lines, for files known not to mix line endings. In all other
        files, LF, CRLF and CR are all treated as record terminators.
    delimiter: the ASCII field delimiter. Pass the same one to `read_records`.
    """
    size = F.col("size_bytes")
    fits_in_plan = (
        not keep_bodies and len(objects.select().take(FEW_OBJECTS + 1)) <= FEW_OBJECTS
    )
    store = held_in_plan if fits_in_plan else materialize
    if "body" in objects.columns:
        objects = objects.withColumn("is_large", F.lit(False))
        # Rebalance so that a small number of input files doesn't limit parsing parallelism.
        if len(objects.inputFiles()) < get_default_parallelism(objects):
            objects = objects.hint("rebalance")
    else:
        objects = objects.withColumn(
            "is_large", _should_split(F.col("object_key"), size, split_bytes)
        )
        if check_encoding:
            objects = repartition_by_size(objects, F.least(size, F.lit(split_bytes)))
        else:
            objects = objects.repartition(get_default_parallelism(objects))

    projected = objects if keep_bodies else objects.drop("body")
    inspect = partial(
        _inspect,
        check_encoding=check_encoding,
        keep_heads=keep_bodies,
        line_check=line_check,
        delimiter=delimiter,
    )
    inspected = map_records(
        objects, inspect, extended(projected.schema, _INSPECTION_FIELDS)
    )
    line_ends = F.when(F.col("line_sep") == LF, ONLY_LF).otherwise(ANY_LINE_END)
    files = store(inspected).withColumn("line_ends", line_ends)
    large_files = files.filter("is_large").drop("is_utf8", "pieces")
    if "body" in objects.columns or large_files.isEmpty():
        return files
    splits = _cut(
        large_files,
        split_bytes // _SPLITS_PER_THRESHOLD,
        check_encoding,
        number_rows,
        delimiter,
    )
    return files.filter("NOT is_large").unionByName(
        store(large_files.join(splits, "object_key"))
    )


def readable_files(objects: DataFrame) -> DataFrame:
    """Inspect the data files in `objects`, reporting and excluding any that aren't valid UTF-8."""
    files = inspect_files(filter_data_objects(objects))
    invalid_files = files.filter(~F.col("is_utf8")).select("object_key")
    report_problems(invalid_files, "files left out as not UTF-8", strict=False)
    return files.filter("is_utf8")
