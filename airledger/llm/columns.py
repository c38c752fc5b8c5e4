"""Column helpers shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import column


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, which identifies its exact duplicates."""
    return F.unhex(F.sha2(text, 256))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of `df` that are not in `names`, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def pack_row_struct(df: DataFrame, exclude: Iterable[str]) -> Column:
    """Pack all columns but `exclude` into a `row` struct to avoid clashes with temporary columns."""
    return F.struct(*map(column, columns_except(df, exclude))).alias("row")
