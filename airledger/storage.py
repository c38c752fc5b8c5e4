"""Path and single-file utilities for the file systems that Spark reads.

Spark reads and writes whole datasets. These helpers cover what its readers and writers don't:
small marker files, and opening an individual object inside a task.
"""

import datetime
import io
import json
import math
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import Any, BinaryIO, NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*)|(?=/))(?P<path>.*)", re.S
)
_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 2**20

# Maps compressed file extensions to their codecs.
COMPRESSED_SUFFIXES = {".gz": "gzip", ".bz2": "bz2"}

# Cache in a plain dict: a functools.cache wrapper cannot be pickled by value for the executors.
_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the file system Spark would use, and strip trailing slashes."""
    if not path:
        raise ValueError("a path is required")
    path = os.fspath(path)
    if not _URI.fullmatch(path):
        default_fs = spark.sql("SET fs.defaultFS").first().value
        if default_fs.startswith("file:"):
            path = "file:" + os.path.abspath(path)
        elif path.startswith("/"):
            path = default_fs.rstrip("/") + path
        else:
            raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    scheme, authority, uri_path = _URI.fullmatch(path).groups()
    prefix = f"{scheme}://{authority}" if authority else f"{scheme}:"
    return prefix + posixpath.normpath("/" + uri_path.lstrip("/")).rstrip("/")


def path_of(uri: str) -> str:
    """Return the path component of a URI, without its scheme and authority."""
    return _URI.fullmatch(uri)["path"]


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return _GLOB_CHARACTER.sub(r"\\\1", path)


def pattern_root(path: str) -> str:
    """Return the directory above the first wildcard in a qualified path.

    A path that has no wildcard, or that exists literally, is returned unchanged.
    """
    wildcard = _GLOB_CHARACTER.search(path)
    return (
        path[: wildcard.start()].rpartition("/")[0]
        if wildcard and not exists(path)
        else path
    )


def glob_to_regex(pattern: str) -> str:
    """Convert a glob to a regex for keys that match it or are nested under a match."""
    replacements = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}
    parts, depth = [], 0
    for token in re.findall(r"\\.|\[[^]]+]|.", pattern, re.S):
        depth += (token == "{") - (token == "}")
        if token.startswith("[") and len(token) > 1:
            parts.append(token.replace("[!", "[^", 1))
        else:
            parts.append(
                "|"
                if token == "," and depth
                else replacements.get(token, re.escape(token[-1]))
            )
    return f"^{''.join(parts)}(?:/|\\z)"


def contains(folder: str, path: str) -> bool:
    """Return whether `path` equals `folder` or is nested under it. Both must be qualified."""
    return f"{path}/".startswith(f"{folder}/")


def require_disjoint_paths(source: str, target: str) -> None:
    """Raise if two qualified paths overlap, as a job would then read or overwrite its own files."""
    if contains(source, target) or contains(target, source):
        raise ValueError(f"the output {target} must lie outside the input {source}")


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, bucket = _file_systems[root]
    return file_system, bucket.rstrip("/") + path


def exists(uri: str) -> bool:
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing. Subdirectories have no size."""

    name: str
    size_bytes: int | None = None
    modified_at: datetime.datetime | None = None


def _scan_local_directory(path: str) -> Iterator[DirectoryEntry]:
    with suppress(FileNotFoundError), os.scandir(path or "/") as entries:
        for entry in entries:
            # An entry may be deleted between the listing and the stat call.
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield DirectoryEntry(entry.name)
                elif entry.is_file():
                    file_stat = entry.stat()
                    modified_at = datetime.datetime.fromtimestamp(
                        file_stat.st_mtime, datetime.UTC
                    )
                    yield DirectoryEntry(entry.name, file_stat.st_size, modified_at)


def list_directory(uri: str) -> Iterator[DirectoryEntry]:
    """Yield a directory's entries in arbitrary order, or nothing if it does not exist.

    Local and mounted directories are scanned lazily, in constant memory. For other file systems
    Arrow only returns the full listing, which stays in memory during iteration.
    """
    file_system, path = resolve_file_system(uri)
    if uri.startswith("file:"):
        yield from _scan_local_directory(path)
        return
    for info in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        name = info.path[len(path) + 1 :]
        yield (
            DirectoryEntry(name, info.size, info.mtime)
            if info.is_file
            else DirectoryEntry(name)
        )


def list_names(uri: str, prefix: str = "") -> list[str]:
    """Return the sorted names of the directory entries that start with `prefix`."""
    return sorted(
        entry.name for entry in list_directory(uri) if entry.name.startswith(prefix)
    )


def open_unbuffered(uri: str) -> BinaryIO:
    """Open a file for seekable reading. Only the requested bytes are fetched."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    return io.BufferedReader(open_unbuffered(uri), buffer_size=1 << 16)


def infer_codec(name: str) -> str | None:
    return COMPRESSED_SUFFIXES.get(posixpath.splitext(name)[1])


def open_content(uri: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_stream(path, infer_codec(path))


def read_chunks(stream: BinaryIO, size_bytes: int | None = None) -> Iterator[bytes]:
    """Yield chunks of up to 1 MiB until EOF or, if given, until `size_bytes` have been read."""
    remaining = math.inf if size_bytes is None else size_bytes
    while remaining > 0 and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk


def make_directory(uri: str) -> str:
    file_system, path = resolve_file_system(uri)
    file_system.create_dir(path)
    return uri


def create_file(uri: str, codec: str | None = None) -> BinaryIO:
    file_system, path = resolve_file_system(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, codec)


def _concat_local_files(parts: Sequence[str], uri: str) -> None:
    with open(path_of(uri), "wb") as dst:
        for part in parts:
            with open(path_of(part), "rb") as src:
                remaining = os.fstat(src.fileno()).st_size
                while remaining and (
                    copied := os.copy_file_range(src.fileno(), dst.fileno(), remaining)
                ):
                    remaining -= copied
                if remaining:
                    raise OSError(f"the file system did not copy {part}")


def concat_files(parts: Sequence[str], uri: str) -> None:
    """Concatenate the files in `parts`, in order, into the file `uri`.

    Local and mounted files use `copy_file_range`, which many file systems implement as a
    server-side copy or reflink. Where that is unsupported, data is streamed through this process.
    """
    if all(path.startswith("file:") for path in [uri, *parts]) and hasattr(
        os, "copy_file_range"
    ):
        with suppress(OSError):
            return _concat_local_files(parts, uri)
    with create_file(uri) as dst:
        for part in parts:
            with open_unbuffered(part) as src:
                for chunk in read_chunks(src):
                    dst.write(chunk)


def publish(draft: str, uri: str) -> None:
    """Atomically move a finished file to its final path, so readers never see a partial write."""
    file_system, path = resolve_file_system(uri)
    file_system.create_dir(posixpath.dirname(path))
    file_system.move(resolve_file_system(draft)[1], path)


def _read_marker_versions(uri: str) -> list[dict]:
    versions = []
    for slot in (0, 1):
        with suppress(FileNotFoundError), open_file(f"{uri}-{slot}.json") as file:
            versions.append(json.load(file))
    return sorted(versions, key=lambda version: version["number"])


def read_marker(uri: str, default: Any = None) -> Any:
    """Return the last value committed by `write_marker`, or `default` if there is none."""
    versions = _read_marker_versions(uri)
    return versions[-1]["value"] if versions else default


def write_marker(uri: str, value: Any) -> None:
    """Persist a small value so that a crash leaves either the new or the previous value intact.

    Writes alternate between two files, since some file systems replace a file by deleting it first.
    """
    versions = _read_marker_versions(uri)
    next_version = versions[-1]["number"] + 1 if versions else 0
    temp_uri = f"{posixpath.dirname(uri)}/.draft-{uuid.uuid4().hex}"
    with create_file(temp_uri) as file:
        file.write(json.dumps({"number": next_version, "value": value}).encode())
    publish(temp_uri, f"{uri}-{next_version % 2}.json")


class TempDirectory:
    """A new, uniquely named temporary directory. This package deletes nothing else."""

    def __init__(self, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.uri = f"{parent}/{self.name}"

    def remove(self, subdir: str = "") -> None:
        uri = f"{self.uri}/{subdir}".rstrip("/")
        if exists(uri):
            file_system, path = resolve_file_system(uri)
            file_system.delete_dir(path)

    def __enter__(self) -> str:
        return self.uri

    def __exit__(self, *error) -> None:
        self.remove()
