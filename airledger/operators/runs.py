"""Find runs of consecutive equal values in each device's time series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.times import utc_day


def _merge_runs(
    runs: DataFrame, keys: list[str], window: WindowSpec, is_continuation: Column
) -> DataFrame:
    """Merge each run into the previous run in `window` where `is_continuation` is true."""
    numbered = runs.withColumns(
        {
            "starts": F.when(is_continuation, 0).otherwise(1),
            "next_start": F.coalesce("next_start", F.lead("start_time").over(window)),
        }
    ).withColumn(
        "run", F.sum("starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "run", "state").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak").alias("peak"),
        F.max_by("next_start", "start_time").alias("next_start"),
    )


def find_equal_value_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    peak_of: str | None = None,
) -> DataFrame:
    """Find maximal runs of equal `value_cols` per key. `time_col` must be unique within a key.

    Returns the key and value columns, `start_time`, `end_time`, `reading_count`, the start of the
    following run (`next_start`), and the maximum of `peak_of` (`peak`). Runs are computed per day,
    and only each day's first and last runs are merged across days, so no window partition holds
    more than one day of a key's readings.
    """
    single_row_runs = df.select(
        key,
        utc_day(F.col(time_col)).alias("day"),
        F.struct(*value_cols).alias("state"),
        F.col(time_col).alias("start_time"),
        F.col(time_col).alias("end_time"),
        F.lit(1).alias("reading_count"),
        (F.col(peak_of) if peak_of else F.lit(None).cast("double")).alias("peak"),
        F.lit(None).cast("timestamp").alias("next_start"),
    )
    day_window = Window.partitionBy(key, "day").orderBy("start_time")
    daily_runs = _merge_runs(
        single_row_runs,
        [key, "day"],
        day_window,
        F.lag("state").over(day_window) == F.col("state"),
    )

    is_first_run = F.col("run") == 1
    tagged_runs = daily_runs.withColumns(
        {
            "opens_day": is_first_run,
            "lane": F.when(
                ~is_first_run & F.col("next_start").isNotNull(), F.col("day")
            ),
        }
    )
    merge_window = Window.partitionBy(key, "lane").orderBy("start_time")
    is_continuation = F.col("opens_day") & (
        F.lag("state").over(merge_window) == F.col("state")
    )
    return _merge_runs(
        tagged_runs, [key, "lane"], merge_window, is_continuation
    ).select(
        key, "state.*", "start_time", "end_time", "reading_count", "next_start", "peak"
    )
