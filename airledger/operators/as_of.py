"""Backward as-of join with a time tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import seconds_between, time_bucket_index
from airledger.operators.groups import latest_per_key


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    tolerance_seconds: int,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add an `event` struct with the latest event for each row's key at or before its timestamp.

    `event` is null if nothing matches within the tolerance. Timestamp ties go to the event with the
    highest `tiebreak_cols`. To avoid skew from hot keys or timestamps, matches are computed once per
    distinct key and timestamp, in time buckets the size of the tolerance, then equi-joined back.
    """
    value_cols = [
        name for name in events.columns if name not in (key, time_col, *tiebreak_cols)
    ]
    bucket = time_bucket_index(F.col(time_col), tolerance_seconds)
    candidates = latest_per_key(
        events, [key, time_col], tiebreak_cols, value_cols
    ).select(
        key,
        time_col,
        F.struct(time_col, *value_cols).alias("event"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    probes = df.select(key, time_col).distinct().withColumn("slot", bucket)

    is_probe = F.isnull("event")
    running_window = (
        Window.partitionBy(key, "slot")
        .orderBy(time_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .dropna(subset=[key, time_col])
        .withColumn("latest", F.last("event", ignorenulls=True).over(running_window))
        .filter(
            is_probe
            & (
                seconds_between(F.col("latest")[time_col], F.col(time_col))
                <= tolerance_seconds
            )
        )
    )
    return df.join(
        matches.select(key, time_col, F.col("latest").alias("event")),
        [key, time_col],
        "left",
    )
