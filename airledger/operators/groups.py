"""Per-group row selection that avoids processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.lookup import Lookup

# Maximum number of rows from one group that an operator may hold in a single task.
GROUP_LIMIT = 500_000

_RANKING_BUCKETS = 64


def weighted_count_if(condition: Column) -> Column:
    """Like `count_if`, for pre-aggregated rows weighted by their `count` column."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` from each key's latest row by `order_cols`, preserving null values.

    Partial aggregation means each task shuffles only one row per key, regardless of input size.
    """
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return rows.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
    position: str = "position",
) -> DataFrame:
    """Return the first `count` rows per key by `order_cols`, with a 1-based rank in `position`."""

    def filter_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return df.withColumn(position, rank).filter(F.col(position) <= count)

    # Spark limits groups before the shuffle up to this threshold. Above it, pre-filter by salted key.
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(_RANKING_BUCKETS))
        rows = filter_top_n(rows, *keys, salt)
    return filter_top_n(rows, *keys)


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = GROUP_LIMIT
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups of at most `limit` rows and larger ones (None if there are none).

    Small groups are safe for a window or grouped UDF. Skewed groups need an algorithm that
    distributes them across tasks. Keys must not be null.
    """
    group_sizes = rows.groupBy(*keys).count()
    skewed_keys = Lookup.of(group_sizes.filter(F.col("count") > limit).select(*keys))
    if skewed_keys.row_count == 0:
        return rows, None
    return skewed_keys.attach(rows, list(keys), "left_anti"), skewed_keys.attach(
        rows, list(keys), "left_semi"
    )


def number_rows(rows: DataFrame, key: str, order_col: str, into: str) -> DataFrame:
    """Add a 1-based row number per key, ordered by `order_col` (integers, unique within a key).

    Rows are ranked within range buckets of `order_col`, then offset by earlier buckets' row counts.
    """
    rows = rows.withColumn("stretch", F.floor(F.col(order_col) / GROUP_LIMIT))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("stretch")) - F.col(
        "count"
    )
    bucket_offsets = (
        rows.groupBy(key, "stretch")
        .count()
        .select(key, "stretch", offset.alias("offset"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(key, "stretch").orderBy(order_col)
    )
    numbered = rows.join(bucket_offsets, [key, "stretch"]).withColumn(
        into, F.col("offset") + local_rank
    )
    return numbered.drop("stretch", "offset")


def split_by_time(rows: DataFrame, time_col: str, count: int) -> list[DataFrame]:
    """Split `rows` into `count` equal time intervals by a non-null timestamp, earliest first."""
    micros = F.unix_micros(time_col)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    min_micros, span = min_micros or 0, (max_micros or 0) - (min_micros or 0) + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + span * i // count))
        for i in range(count + 1)
    ]
    return [
        rows.filter((F.col(time_col) >= start) & (F.col(time_col) < stop))
        for start, stop in zip(bounds, bounds[1:])
    ]
