"""Spark task retries must not leave partial or duplicate output from failed attempts."""

import json

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import materialize_with_metrics
from airledger.sinks.folders import write_partitions
from airledger.sources.days import read_partitions
from airledger.sinks.mirror import write_files
from airledger.sources.http import Client
from airledger.sources.todo_service import TodoService
from tests.support import FakeServer, collect_sorted_rows, list_data_files


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it yields all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retry_does_not_duplicate_lines_in_a_mirrored_file(spark, tmp_path):
    lines_df = spark.range(90_000, numPartitions=3).select(
        F.lit("a.csv").alias("object_key"),
        F.col("id").alias("row_no"),
        F.col("id").cast("string").alias("line"),
    )
    assert collect_sorted_rows(
        write_files(fail_first_attempt(lines_df), str(tmp_path), in_order=True)
    ) == [("a.csv", 90_000)]
    (path,) = list_data_files(tmp_path).values()
    assert path.read_text().split() == [str(n) for n in range(90_000)]


def test_rows_are_written_and_counted_once(spark, tmp_path):
    df = fail_first_attempt(
        spark.range(90_000, numPartitions=3).withColumn(
            "date", F.lit(None).cast("date")
        )
    )
    write_result = write_partitions(df, str(tmp_path), "date", regroup=False)
    assert write_result.rows == write_result.null_dates == 90_000
    assert (
        read_partitions(spark, str(tmp_path), "id bigint, date date").count() == 90_000
    )
    assert materialize_with_metrics(df)[1] == {"rows": 90_000}


def test_retry_does_not_duplicate_rows_in_task_committed_partitions(spark, tmp_path):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "id", "date(NULL) date", "id % 2 key"
    )
    write_result = write_partitions(
        fail_first_attempt(df), str(tmp_path), "key", regroup=False
    )
    stored_df = read_partitions(spark, str(tmp_path), "id bigint, date date, key int")
    assert (
        write_result.rows == stored_df.count() == 90_000
        and len(list_data_files(tmp_path)) == 6
    )


def test_a_retried_draft_reuses_its_idempotency_key_and_records_one_response(
    spark, tmp_path
):
    def respond(request):
        key = int(request.headers["Idempotency-Key"])
        if key == 3 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return 201, json.dumps({"id": key})

    server = FakeServer(tmp_path / "calls", respond)
    drafts_df = spark.range(6).selectExpr(
        "id AS draft_id", "1 AS user_id", "'t' AS title", "true AS completed"
    )
    service = TodoService(
        "https://todos.example.invalid/todos", Client(server, connections=1)
    )
    responses_df = service.create(drafts_df, str(tmp_path / "replies"))

    assert collect_sorted_rows(responses_df, "draft_id", "id") == [
        (n, n) for n in range(6)
    ]
    keys = sorted(
        request["headers"]["Idempotency-Key"] for request in server.requests()
    )
    assert keys == list("0011223345")
