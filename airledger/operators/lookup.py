"""Join a large DataFrame to a lookup table whose size is only known at runtime."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from airledger.functions.text import column
from airledger.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20

_ENTRY_BYTES = 32


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes that a value occupies in a join's hash table."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            F.lit(16),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        value = F.to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(value).cast("bigint"), F.lit(0))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that selects a join strategy from its estimated size.

    A table within the broadcast limit is broadcast to avoid a shuffle. Otherwise both sides are
    shuffled for a sort-merge join. Since neither side is pre-partitioned by the join key, adaptive
    query execution can split a skewed key across tasks.
    """

    table: DataFrame
    row_count: int
    is_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, broadcast_limit: int | None = None) -> "Lookup":
        limit_bytes = (
            BROADCAST_LIMIT_BYTES if broadcast_limit is None else broadcast_limit
        )
        field_bytes = [
            _estimate_value_bytes(column(field.name), field.dataType)
            for field in table.schema
        ]
        row_bytes = sum(field_bytes, F.lit(_ENTRY_BYTES))
        materialized, metrics = materialize_with_metrics(table, bytes=F.sum(row_bytes))
        return cls(
            materialized, metrics["rows"], (metrics["bytes"] or 0) <= limit_bytes
        )

    def attach(
        self,
        rows: DataFrame,
        on: str | list[str] | Column,
        how: str = "left",
        **renames: str
    ) -> DataFrame:
        """Join `rows` to the lookup table, first renaming lookup columns given as `old="new"`."""
        table = self.table.toDF(
            *[renames.get(name, name) for name in self.table.columns]
        )
        return rows.join(
            table.hint("broadcast" if self.is_broadcast else "merge"), on, how
        )
