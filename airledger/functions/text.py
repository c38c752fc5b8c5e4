"""Parsing and CSV serialization of string values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if a CSV header gave it dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_decimal(text: Column) -> Column:
    """Check whether `text` is a decimal number with an optional sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_bigint(text: Column) -> Column:
    return text.rlike(r"^[+-]?\d+\z") & text.try_cast("bigint").isNotNull()


def decimal_number(text: Column) -> Column:
    """Parse a decimal string, ignoring surrounding spaces. `NaN`, `0x1F` and `2d` return null."""
    return F.when(is_decimal(F.trim(text)), text.try_cast("double"))


def csv_line(cells: Column) -> Column:
    """Serialize an array of strings as one CSV record. Nulls become empty fields."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quoting = (
            cell.contains(",")
            | cell.contains('"')
            | cell.contains("\n")
            | cell.contains("\r")
        )
        return F.when(needs_quoting, quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")
