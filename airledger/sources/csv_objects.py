"""Read CSV objects that Spark's file reader cannot handle, while still using Spark's parser.

The built-in reader doesn't number rows, cannot read file contents from a DataFrame, supports only
one line separator per scan, and cannot split a file that may contain quoted line breaks. Here,
tasks emit each record's raw bytes and `from_csv` parses them into cells. A byte-order mark and
blank lines are ignored, and invalid UTF-8 is decoded as U+FFFD.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.csv_format import READ_OPTIONS
from airledger.functions.text import null_if_empty
from airledger.sources.records import (
    ANY_LINE_END,
    Spans,
    record_array,
    iter_record_spans,
)
from airledger.storage import infer_codec, open_content, open_unbuffered, read_chunks
from airledger.tasks import extended, repartition_by_size

OTHER_CELLS = "other_cells"

_BATCH_BYTES = 2**20
# Above this many distinct column counts, the counts are rounded up to powers of two.
_MAX_DISTINCT_WIDTHS = 12


def _iter_chunks(split: dict) -> Iterator[bytes]:
    """Yield the bytes of an inline body, split or file, reusing any prefix cached by inspection."""
    uri = split.get("uri")
    head = split.get("head") or b""
    if not uri or not split.get("has_more", True):
        yield split.get("body") or head[split.get("start") : split.get("stop")]
    elif infer_codec(uri):
        with open_content(uri) as content:
            yield from read_chunks(content)
    else:
        start = split.get("start") or 0
        stop = split.get("stop")
        yield head[start:stop]
        with open_unbuffered(uri) as file:
            file.seek(max(start, len(head)))
            yield from read_chunks(file, stop and stop - file.tell())


def _read_splits(
    batches: Iterator[pa.RecordBatch], carried: list[str], delimiter: str
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, int, Spans]]
    ) -> pa.RecordBatch:
        split_indices, first_row_nos, span_groups = zip(*buffer)
        counts = np.array([len(group.starts) for group in span_groups])
        offsets = np.repeat(first_row_nos - (np.cumsum(counts) - counts), counts)
        rows = batch.select(carried).take(np.repeat(split_indices, counts))
        rows = rows.append_column("row_no", pa.array(np.arange(len(offsets)) + offsets))
        return rows.append_column("record", record_array(span_groups))

    for batch in batches:
        buffer, buffer_bytes = [], 0
        for index, split in enumerate(batch.drop_columns(carried).to_pylist()):
            row_no = split.get("first_row_no") or 0
            line_ends = split.get("line_ends", ANY_LINE_END)
            for spans in iter_record_spans(
                _iter_chunks(split), line_ends, not split.get("start"), delimiter
            ):
                buffer.append((index, row_no, spans))
                row_no = row_no + len(spans.starts)
                buffer_bytes = buffer_bytes + len(spans.data)
                if buffer_bytes >= _BATCH_BYTES:
                    yield build_batch(batch, buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield build_batch(batch, buffer)


def _read_raw_records(
    pieces: DataFrame, carried: list[str], delimiter: str = ","
) -> DataFrame:
    schema = extended(pieces.select(*carried).schema, "row_no bigint, record binary")
    records = pieces.mapInArrow(
        partial(_read_splits, carried=carried, delimiter=delimiter), schema
    )
    return records.withColumn("record", F.col("record").cast("string"))


def _distribute_splits(files: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one row per file, or per split of a large file, balanced across partitions by size."""
    if "body" in files.columns:
        return files.select(*carried, "line_ends", "body")
    source_columns = ["uri", "size_bytes", "line_ends", "head", "has_more"]
    splits = files.select(*carried, *source_columns, F.inline_outer("pieces"))
    size = F.coalesce(F.col("stop") - F.col("start"), "size_bytes")
    return repartition_by_size(splits, size)


def read_incoming_splits(pieces: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Read each raw `record` from `split_incoming_files` output. Only headers have `row_no` 0."""
    carried = ["object_key", *carry]
    return _read_raw_records(
        pieces.select(*carried, "uri", "start", "stop", "first_row_no"), carried
    )


def with_cells(
    records: DataFrame,
    widths: Collection[int],
    width: Column | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Parse each `record`'s leading fields into a `cells` array; empty or missing ones are null.

    The array length is the single value in `widths`, or each row's `width` if there are several.
    """
    is_rounded = len(widths) > _MAX_DISTINCT_WIDTHS
    widths = sorted(
        {1 << (n - 1).bit_length() for n in widths} if is_rounded else widths
    )

    # from_csv stops at U+FFFF and may drop a leading U+FEFF, so percent-encode them before parsing.
    record = escaped = F.col("record")
    for character in "%+\uffff\ufeff":
        escaped = F.replace(escaped, F.lit(character), F.lit(quote(character)))
    needs_escaping = record.contains("\uffff") | record.startswith("\ufeff")
    text = F.when(F.col("is_awkward"), escaped).otherwise(record)

    parsed = {}
    candidates = []
    options = READ_OPTIONS | {"sep": delimiter}
    for prev_width, n in zip([0, *widths], widths):
        row = F.from_csv(text, ", ".join(f"c{i} string" for i in range(n)), options)
        fields = (f"parsed{n}.c{i}" for i in range(n))
        cells = F.array(
            *(F.expr(f"if(is_awkward, url_decode({x}), {x})") for x in fields)
        )
        if len(widths) > 1:
            row, cells = (
                F.when(width.between(prev_width + 1, n), x) for x in (row, cells)
            )
        parsed[f"parsed{n}"] = row
        candidates.append(cells)
    cells = (
        F.slice(F.coalesce(*candidates), 1, width)
        if is_rounded
        else F.coalesce(*candidates)
    )
    rows = records.withColumn("is_awkward", needs_escaping).withColumns(parsed)
    return rows.select(*records.columns, cells.alias("cells"))


def read_records(
    files: DataFrame,
    carry: Sequence[str] = (),
    width: Column | int | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read inspected files as `object_key`, the `carry` columns, `row_no`, `record` and `cells`.

    The header is row 0. Only the first `width` cells are parsed, defaulting to the length of the
    file's header. Rows from the same split stay together and in order until the next shuffle.
    """
    carried = ["object_key", *carry]
    if isinstance(width, int):
        records = _read_raw_records(
            _distribute_splits(files, carried), carried, delimiter
        )
        return with_cells(records, [max(width, 1)], delimiter=delimiter)
    width = F.greatest(F.size("header") if width is None else width, F.lit(1))
    files = files.withColumn("n_cells", width)
    carried = [*carried, "n_cells"]
    widths = files.agg(F.collect_set("n_cells")).first()[0] or [1]
    records = _read_raw_records(_distribute_splits(files, carried), carried, delimiter)
    return with_cells(records, widths, F.col("n_cells"), delimiter).drop("n_cells")


def count_rows(files: DataFrame) -> DataFrame:
    """Return the `row_count` of each inspected file, excluding the header."""
    records = _read_raw_records(
        _distribute_splits(files, ["object_key"]), ["object_key"]
    )
    row_nos = records.select("object_key", "row_no").union(
        files.select("object_key", F.lit(0))
    )
    return row_nos.groupBy("object_key").agg(
        F.count_if(F.col("row_no") > 0).alias("row_count")
    )


def position_of(name: str, header: Column | str = "header") -> Column:
    """Return the zero-based index of the first occurrence of `name` in `header`, or -1."""
    return (F.array_position(header, name) - 1).cast("int")


def cell_at(cells: Column | str, position: Column) -> Column:
    """Return the cell at `position`, or null if it is empty or missing from the row or header."""
    return null_if_empty(F.get(cells, position))


def deduplicate_column_names(
    names: Sequence[str], taken: Sequence[str] = ()
) -> list[str]:
    """Append underscores until each name is non-empty, unique and not in `taken`, ignoring case."""
    seen = {"", *(name.lower() for name in taken)}
    result = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        result.append(name)
    return result


def _other_cells(names: Sequence[str]) -> Column:
    """Map columns not in `names` to their non-empty cells, using each name's first occurrence."""

    def build_entry(name: Column, index: Column) -> Column:
        is_other = ~name.isin(*names) & (F.array_position("header", name) == index + 1)
        return F.struct(name, F.when(is_other, cell_at("cells", index)).alias("cell"))

    entries = F.filter(
        F.transform("header", build_entry), lambda entry: entry["cell"].isNotNull()
    )
    return F.map_from_entries(entries).alias(OTHER_CELLS)


def read_columns(
    files: DataFrame,
    names: Sequence[str],
    carry: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Read the columns in `names` from inspected files as strings, with row numbers.

    Cells after a file's last requested column are not parsed. With `keep_others`, all remaining
    columns are collected in the `other_cells` map, however many distinct names the files have.
    """
    files = files.withColumn(
        "positions", F.array(*map(position_of, names)).cast("array<int>")
    )
    metadata_cols = ["object_key", *carry, "row_no"]
    cells = [
        F.get("cells", F.col("positions")[index]).alias(alias)
        for index, alias in enumerate(
            deduplicate_column_names(names, [*metadata_cols, OTHER_CELLS])
        )
    ]
    if keep_others:
        rows = read_records(files, [*carry, "positions", "header"])
        cells.append(_other_cells(names))
    else:
        rows = read_records(files, [*carry, "positions"], F.array_max("positions") + 1)
    return rows.filter(F.col("row_no") > 0).select(*metadata_cols, *cells)
