"""Token shard file format: the Zstandard seekable format with one frame per document.

    document frames | catalogue (a skippable frame) | seek table (a skippable frame)

A document frame stores token IDs as 2- or 4-byte little-endian integers. The catalogue stores that
width, the number of leading documents with a null `doc_id`, and every non-null `doc_id`. The seek
table stores each frame's compressed size, uncompressed size and checksum. Any zstd decoder can
decompress a shard into a flat sequence of token IDs.
"""

import io
import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and the checksum flag of the Zstandard seekable format, version 0.1.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

# `struct` formats and sizes. Skippable frames and the catalogue share the two-field header;
# seek table entries have three fields.
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptShardError(ValueError):
    """Raised when a file is not a shard, is truncated, or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class ShardWriter:
    """Streams documents to `file`. Documents with a null `doc_id` must be added first."""

    def __init__(self, file: BinaryIO, max_token_id: int, level: int = 1):
        self._file = file
        self._id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = array("q")
        self.n_documents = self.n_tokens = self.n_bytes = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._id_type).tobytes()
        frame = self._compressor.compress(uncompressed)
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        if doc_id is not None:
            self._doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)
        self.n_bytes += len(frame)

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        n_null_ids = self.n_documents - len(self._doc_ids)
        payload = struct.pack(_HEADER, self._id_type.itemsize, n_null_ids)
        payload += np.array(self._doc_ids, "<i8").tobytes()
        payload += struct.pack("<I", _checksum(payload))
        catalogue = _build_skippable_frame(_SKIPPABLE_MAGIC, payload)
        seek_table = bytes(self._entries) + struct.pack(
            _ENTRY, len(catalogue), 0, _checksum(b"")
        )
        seek_table += struct.pack(
            _FOOTER, self.n_documents + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            catalogue + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table)
        )


class ShardReader:
    """Reads a shard from a seekable `file`, loading metadata eagerly and documents on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, io.SEEK_END)
        footer = self._read(file_size - _FOOTER_BYTES, _FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not n_frames:
            raise CorruptShardError("the file doesn't end with a seek table")
        table_size = n_frames * _ENTRY_BYTES
        seek_table = self._read(file_size - _FOOTER_BYTES - table_size, table_size)
        self._entries = np.frombuffer(seek_table, "<u4").reshape(-1, 3).astype(np.int64)
        self._bounds = np.concatenate([[0], np.cumsum(self._entries[:, 0])]).tolist()
        if self._bounds[-1] + _HEADER_BYTES + table_size + _FOOTER_BYTES != file_size:
            raise CorruptShardError("the seek table doesn't match the file's size")

        catalogue = self._frame(n_frames - 1)[_HEADER_BYTES:]
        if struct.pack("<I", _checksum(catalogue[:-4])) != catalogue[-4:]:
            raise CorruptShardError("the catalogue doesn't match its checksum")
        token_width, self.n_nameless = struct.unpack_from(_HEADER, catalogue)
        self._id_type = np.dtype(f"<u{token_width}")
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(catalogue[_HEADER_BYTES:-4], "<i8")
        self.lengths = self._entries[:-1, 1] // token_width
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("the file is too short")
        self._file.seek(offset)
        return self._file.read(size)

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._bounds[index], self._bounds[index + 1] - self._bounds[index]
        )

    def doc_id(self, index: int) -> int | None:
        return (
            int(self.doc_ids[index - self.n_nameless])
            if index >= self.n_nameless
            else None
        )

    def numbers_of(self, doc_id: int) -> range:
        """Return the frame indices of the documents with this `doc_id`."""
        start, end = (
            np.searchsorted(self.doc_ids, doc_id, side) for side in ("left", "right")
        )
        return range(self.n_nameless + start, self.n_nameless + end)

    def ids(self, index: int) -> np.ndarray:
        _, uncompressed_size, checksum = self._entries[index].tolist()
        frame = self._frame(index)
        try:
            size_matches = zstandard.frame_content_size(frame) == uncompressed_size
            uncompressed = self._decompressor.decompress(frame) if size_matches else b""
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"frame {index} cannot be unpacked") from error
        if not size_matches or _checksum(uncompressed) != checksum:
            raise CorruptShardError(f"frame {index} doesn't match its checksum")
        return np.frombuffer(uncompressed, self._id_type)
