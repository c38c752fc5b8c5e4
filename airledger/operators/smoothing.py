"""Exponential smoothing, a recurrence that cannot be expressed with a window frame."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airledger.tasks import extended


def with_exponential_smoothing(
    df: DataFrame, key: str, order_col: str, value_col: str, alpha: float, into: str
) -> DataFrame:
    """Add the exponentially weighted moving average of `value_col` per key, ordered by `order_col`.

    Each result is `alpha * value + (1 - alpha) * previous_result`. Tasks stream sorted rows and
    carry the last result between batches, so a full series is never held in memory.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_smoothed = None, np.nan
        for batch in filter(len, batches):
            keys = batch[key]
            key_changes = pc.not_equal(keys[1:], keys[:-1]).to_numpy(
                zero_copy_only=False
            )
            series_ids = np.concatenate(
                [[False, keys[0].as_py() != last_key], key_changes]
            ).cumsum()
            values = pd.Series(
                np.concatenate([[last_smoothed], batch[value_col].to_numpy()])
            )
            smoothed = (
                values.groupby(series_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()[1:]
            )
            last_key = keys[-1].as_py()
            last_smoothed = smoothed[-1]
            yield batch.append_column(into, pa.array(smoothed))

    sorted_df = df.repartition(key).sortWithinPartitions(key, order_col)
    return sorted_df.mapInArrow(smooth_partition, extended(df.schema, f"{into} double"))
