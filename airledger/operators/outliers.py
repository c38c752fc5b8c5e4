"""Exact robust statistics for groups of any size.

Small groups need one shuffle. Groups too large for a single task are processed in multiple
distributed passes.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.groups import GROUP_LIMIT, split_skewed_groups
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize, materialize_with_metrics
from airledger.tasks import extended

_SKETCH_ACCURACY = 50_000
# Keep values exactly at the clipping threshold despite floating-point rounding error.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12
_CLIPPED_SCHEMA = (
    "kept_count bigint, removed_count bigint, mean double, spread double, rounds int"
)


def _with_large_group_median(
    df: DataFrame, keys: list[str], value_col: str, into: str
) -> DataFrame:
    """Add the exact median of groups that are too large for one task.

    Approximate percentiles bound the median. Clamping values to those bounds preserves the median
    and reduces cardinality enough for tasks to shuffle per-value counts.
    """
    margin = 4 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds_lookup = Lookup.of(df.groupBy(*keys).agg(bounds.alias("bracket")))
    clamped = F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    medians = (
        bounds_lookup.attach(df, keys).groupBy(*keys).agg(F.median(clamped).alias(into))
    )
    return Lookup.of(medians).attach(df, keys)


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Add each group's `group_size`, `median`, and median absolute deviation `mad`."""
    keys = list(keys)
    deviation = F.abs(F.col(value_col) - F.col("median"))
    small_groups, skewed_groups = split_skewed_groups(df, keys, group_limit)
    window = Window.partitionBy(*keys)
    result = small_groups.withColumns(
        {
            "group_size": F.count("*").over(window),
            "median": F.median(value_col).over(window),
        }
    ).withColumn("mad", F.median(deviation).over(window))
    if skewed_groups is None:
        return result

    skewed_groups = materialize(skewed_groups)
    group_sizes = Lookup.of(
        skewed_groups.groupBy(*keys).agg(F.count("*").alias("group_size"))
    )
    with_deviation = _with_large_group_median(
        skewed_groups, keys, value_col, "median"
    ).withColumn("deviation", deviation)
    with_mad = _with_large_group_median(with_deviation, keys, "deviation", "mad").drop(
        "deviation"
    )
    return result.unionByName(group_sizes.attach(with_mad, keys))


def _clip(values: np.ndarray, counts: np.ndarray, sigmas: float) -> dict:
    total_count, iterations = int(counts.sum()), 0
    while True:
        # Subtract the minimum so that identical values have a standard deviation of exactly 0.
        offsets = values - values.min()
        mean_offset = np.average(offsets, weights=counts)
        stddev = math.sqrt(np.average((offsets - mean_offset) ** 2, weights=counts))
        is_inlier = (
            np.abs(offsets - mean_offset)
            <= sigmas * stddev * _ROUNDING_TOLERANCE_FACTOR
        )
        if is_inlier.all():
            break
        values = values[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1
    inlier_count = int(counts.sum())
    return {
        "kept_count": inlier_count,
        "removed_count": total_count - inlier_count,
        "mean": float(values.min() + mean_offset),
        "spread": stddev,
        "rounds": pa.scalar(iterations, pa.int32()),
    }


def _clip_iteratively(
    df: DataFrame, key: str, value_col: str, sigmas: float
) -> DataFrame:
    """Sigma-clip large groups. Inliers always form a range, so each pass just narrows its bounds."""
    bounds = df.groupBy(key).agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.lit(0).alias("rounds"),
    )
    inlier = F.when(
        F.col(value_col).between(F.col("low"), F.col("high")), F.col(value_col)
    )
    mean = F.least(F.greatest(F.avg(inlier), F.min(inlier)), F.max(inlier))
    threshold = sigmas * F.stddev_pop(inlier) * _ROUNDING_TOLERANCE_FACTOR
    has_outliers = (F.min(inlier) < mean - threshold) | (
        F.max(inlier) > mean + threshold
    )
    while True:
        group_stats = (
            Lookup.of(bounds.select(key, "low", "high", "rounds"))
            .attach(df, key)
            .groupBy(key)
            .agg(
                F.count(inlier).alias("kept_count"),
                (F.count("*") - F.count(inlier)).alias("removed_count"),
                mean.alias("mean"),
                F.stddev_pop(inlier).alias("spread"),
                (F.max("rounds") + has_outliers.cast("int")).alias("rounds"),
                F.greatest(F.min(inlier), mean - threshold).alias("low"),
                F.least(F.max(inlier), mean + threshold).alias("high"),
                has_outliers.alias("removes"),
            )
        )
        bounds, metrics = materialize_with_metrics(
            group_stats, unsettled=F.count_if("removes")
        )
        if not metrics["unsettled"]:
            return bounds.drop("low", "high", "removes")


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: float = 3,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Per key, remove values over `sigmas` standard deviations from the mean until convergence.

    Returns the key, `kept_count`, `removed_count`, the final `mean` and population standard
    deviation (`spread`), and the number of iterations that removed outliers (`rounds`).
    """
    if sigmas < 1:
        raise ValueError(
            "below one standard deviation, clipping can remove every value"
        )

    def clip_group(group: pa.Table) -> pa.Table:
        stats = _clip(group[value_col].to_numpy(), group["weight"].to_numpy(), sigmas)
        return pa.table(
            {key: group[key][:1]} | {name: [value] for name, value in stats.items()}
        )

    value_counts = materialize(
        df.groupBy(key, value_col).agg(F.count("*").alias("weight"))
    )
    small_groups, skewed_groups = split_skewed_groups(value_counts, [key], group_limit)
    result = small_groups.groupBy(key).applyInArrow(
        clip_group, extended(df.select(key).schema, _CLIPPED_SCHEMA)
    )
    if skewed_groups is None:
        return result
    skewed_rows = Lookup.of(skewed_groups.select(key).distinct()).attach(
        df.select(key, value_col), key, "left_semi"
    )
    return result.unionByName(
        _clip_iteratively(materialize(skewed_rows), key, value_col, sigmas)
    )
