"""Tests for Python functions that run inside Spark tasks."""

import tracemalloc

import pytest

from airledger.tasks import map_records


@pytest.mark.parametrize("rows_in, rows_out", [(4000, 1), (1, 4000)])
def test_map_records_bounds_memory_usage_for_large_records(spark, rows_in, rows_out):
    def measure_peak_memory(records):
        tracemalloc.start()
        try:
            count = sum(1 for _ in records)
            for _ in range(rows_out):
                yield {"head": bytes(8192)}
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        yield {"count": count, "peak": peak_bytes}

    input_df = spark.range(rows_in, numPartitions=1).selectExpr(
        "binary(repeat('x', 8192)) AS head"
    )
    result_df = map_records(
        input_df, measure_peak_memory, "head binary, count int, peak bigint"
    )
    (metrics,) = result_df.filter("head IS NULL").collect()
    assert metrics["count"] == rows_in and result_df.count() == rows_out + 1
    # Allow for the input records, which are also held in the Arrow batch sent by Spark.
    assert metrics["peak"] < rows_in * 8192 + 8 * 2**20
