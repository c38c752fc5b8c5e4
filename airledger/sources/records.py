"""Find record boundaries in CSV bytes. Field parsing is left to Spark.

A line ending terminates a record unless it is inside a quoted field. Quote state is vectorized
over the whole buffer using the quote offsets, which avoids a Python call per record.
"""

import codecs
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sets of line terminator characters.
ANY_LINE_END, ONLY_LF = "\r\n", "\n"
# Line separators that can be passed to Spark's reader.
LF, CRLF = "\n", "\r\n"


class Spans(NamedTuple):
    """Byte ranges of non-blank records: `data[starts[n] : stops[n]]`, excluding line endings."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def up_to(cls, data: bytes, ends: np.ndarray) -> "Spans":
        starts = np.concatenate([[0], ends + 1])[:-1]
        return cls(data, starts[starts < ends], ends[starts < ends])


def _is_one_of(byte_values: np.ndarray, characters: str) -> np.ndarray:
    mask = byte_values == ord(characters[0])
    for character in characters[1:]:
        mask |= byte_values == ord(character)
    return mask


def has_uniform_line_endings(separator: str, data: bytes) -> bool:
    """Return whether every line ending, quoted or not, is `separator`.

    A separator may be truncated at either end of `data`.
    """
    if separator == LF:
        return b"\r" not in data
    byte_values = np.frombuffer(data, np.uint8)
    return np.array_equal(byte_values[:-1] == ord("\r"), byte_values[1:] == ord("\n"))


def find_record_ends(
    data: bytes, line_ends: str, in_quotes: bool = False, delimiter: str = ","
) -> tuple[np.ndarray, bool]:
    """Return the offsets of unquoted line endings, and whether `data` ends in a quoted field.

    `in_quotes` means `data` starts in a quoted field. An even-length run of quotes leaves the quote
    state unchanged. An odd-length run after a delimiter or line ending toggles it. Any other
    odd-length run closes a field or is literal text, so it always resets the state to unquoted.
    """
    byte_values = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    padded = np.concatenate([[-2], quote_offsets, [-2]])
    run_bounds = np.flatnonzero(padded[1:] - padded[:-1] != 1)
    odd_run_starts = quote_offsets[
        run_bounds[:-1][(run_bounds[1:] - run_bounds[:-1]) % 2 == 1]
    ]

    run_numbers = np.arange(1, len(odd_run_starts) + 1)
    is_toggle = (odd_run_starts == 0) | _is_one_of(
        byte_values[odd_run_starts - 1], delimiter + line_ends
    )
    last_reset = np.maximum.accumulate(
        np.where(is_toggle, -int(in_quotes), run_numbers)
    )
    is_quoted = np.concatenate([[in_quotes], (run_numbers - last_reset) % 2 == 1])

    line_breaks = np.flatnonzero(_is_one_of(byte_values, line_ends))
    return line_breaks[~is_quoted[np.searchsorted(odd_run_starts, line_breaks)]], bool(
        is_quoted[-1]
    )


def iter_record_spans(
    chunks: Iterable[bytes], line_ends: str, at_file_start: bool, delimiter: str = ","
) -> Iterator[Spans]:
    """Yield record spans from a byte stream that starts at a record boundary.

    Only the current chunk and any incomplete record are buffered.
    """
    remainder = b""
    for chunk in filter(None, chunks):
        data = remainder + (
            chunk.removeprefix(codecs.BOM_UTF8) if at_file_start else chunk
        )
        ends, _ = find_record_ends(data, line_ends, delimiter=delimiter)
        remainder = data[ends[-1] + 1 :] if len(ends) else data
        at_file_start = False
        yield Spans.up_to(data, ends)
    if remainder:
        yield Spans.up_to(remainder, np.array([len(remainder)]))


def record_array(parts: list[Spans]) -> pa.Array:
    """Combine the records of all parts into one Arrow array."""
    part_offsets = np.cumsum([0, *(len(part.data) for part in parts)])
    base_offsets = np.repeat(part_offsets[:-1], [len(part.starts) for part in parts])
    # Build a view over the raw bytes in which records alternate with the separators after them.
    offsets = np.full(2 * len(base_offsets) + 1, part_offsets[-1], np.int32)
    offsets[:-1:2] = np.concatenate([part.starts for part in parts]) + base_offsets
    offsets[1::2] = np.concatenate([part.stops for part in parts]) + base_offsets
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(b"".join(part.data for part in parts)),
    ]
    interleaved = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return interleaved.take(np.arange(0, len(interleaved), 2))
