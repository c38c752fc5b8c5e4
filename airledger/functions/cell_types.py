"""Type inference and casting for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.text import is_bigint, is_decimal
from airledger.functions.times import day_of_text, time_of_text

_BIGINT = 1
_DOUBLE = 2
_BOOLEAN = 4
_TIMESTAMP = 8


def _compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with `cell`, or null if it is null."""
    return (
        F.when(
            is_decimal(cell),
            F.when(is_bigint(cell), _BIGINT | _DOUBLE).otherwise(_DOUBLE),
        )
        .when(F.lower(cell).isin("true", "false"), _BOOLEAN)
        .when(day_of_text(cell).isNotNull(), _TIMESTAMP)
        .when(cell.isNotNull(), 0)
    )


def infer_narrowest_type(cell: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all non-null values, else 'string'."""
    type_mask = F.bit_and(_compatible_type_mask(cell))
    return (
        F.when(type_mask.bitwiseAND(_BIGINT) > 0, "bigint")
        .when(type_mask == _DOUBLE, "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast `cell` to `data_type`, parsing timestamps as UTC. Return null if the cast fails."""
    return time_of_text(cell) if data_type == "timestamp" else cell.try_cast(data_type)
