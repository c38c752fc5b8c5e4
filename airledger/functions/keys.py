"""Helpers for object keys, which are file paths relative to a root directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.functions.times import date_prefix

# Matches a date in a key. The pattern is unanchored, so `update=2024-03-01` also matches.
KEY_DATE_PATTERN = r"date=(\d{4}-\d{2}-\d{2})"


def key_date(key: Column) -> Column:
    """Extract the first date in `key` as a string, or null. It may not be a valid calendar date."""
    return null_if_empty(F.regexp_extract(key, KEY_DATE_PATTERN, 1))


def extract_reading_date(key: Column, timestamp_text: Column) -> Column:
    """Return the date in a reading's key, falling back to its timestamp prefix, then to null."""
    return F.coalesce(key_date(key), null_if_empty(date_prefix(timestamp_text)))


def is_hidden(key: Column) -> Column:
    """Check whether a directory or file name in `key` starts with an underscore or a dot."""
    return key.rlike(r"(?:^|/)[_.]")


def is_two_levels_down(key: Column) -> Column:
    """Check whether the glob `*/*` matches `key` or its parent, excluding hidden paths."""
    return key.rlike(r"^[^/]+/[^/]+(?:/[^/]+)?\z") & ~is_hidden(key)


def skip_reason(key: Column, size_bytes: Column) -> Column:
    """Return the reason to skip an object, or null if it may contain CSV data."""
    return (
        F.when(key.endswith("/") | (key == ""), "folder")
        .when(key.endswith(".parquet"), "parquet")
        .when(is_hidden(key), "hidden")
        .when(size_bytes == 0, "empty")
    )


def normalize_prefix(folder: str) -> str:
    """Return `folder` with one trailing slash, so that `in` never matches `in_enriched/`."""
    return folder.rstrip("/") + "/" if folder.strip("/") else ""


def rebase_key(key: Column, old_folder: str, new_folder: str) -> Column:
    """Replace the folder prefix of `key`. A key outside `old_folder` is appended in full."""
    old_prefix = normalize_prefix(old_folder)
    relative_key = F.when(
        key.startswith(old_prefix), F.substr(key, F.lit(len(old_prefix) + 1))
    ).otherwise(key)
    return F.concat(F.lit(normalize_prefix(new_folder)), relative_key)


def input_file_key(root: str) -> Column:
    """Return each row's source file key. Use directly on a file scan below the qualified `root`."""
    # This is evaluated per row. Using `_metadata` makes a scan take 50% longer.
    path = F.input_file_name()
    key_start = F.lit(len(root.encode()) + 2)
    # Spark percent-encodes paths but not `+`, which url_decode would turn into a space.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    decoded = F.when(path.contains("%"), decoded).otherwise(path)
    # If the root URI has no host, Spark may insert an empty host or the default one.
    if root.startswith("file:"):
        key_start = F.when(
            path.startswith("file:///"), key_start + len("//")
        ).otherwise(key_start)
    elif "://" not in root:
        decoded = F.regexp_replace(decoded, "^([^:]+:)//[^/]*", "$1")
    return F.substr(decoded.cast("binary"), key_start).cast("string")
