import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.plans.corrections import (
    apply_revisions,
    current_readings_table,
    enriched_readings_table,
    merge_readings,
)
from airledger.plans.estimates import estimate_table, merge_polls, init_estimate_table
from airledger.plans.quarantine import quarantine_undated
from airledger.problems import CountMismatch
from airledger.sinks.stored_table import StoredTable
from airledger.statements import load_statements
from airledger.tables import POLLUTION, read_table
from tests.comparison import assert_matches_sql
from tests.support import get_file_fingerprints, collect_sorted_rows, list_data_files

SCHEMA = "key int, value string"


def make_stored_table(spark, folder) -> StoredTable:
    return StoredTable(spark, str(folder), SCHEMA, F.col("key") % 2)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    even_key_files = table.read(["0"]).inputFiles()

    table.upsert(
        spark.createDataFrame([(1, None), (3, "d")], SCHEMA), ["key"], batch_id=4
    )
    assert collect_sorted_rows(table.read()) == [
        (None, "c"),
        (1, None),
        (2, "b"),
        (3, "d"),
    ]
    assert table.read(["0"]).inputFiles() == even_key_files
    assert table.has_batch(4) and not table.has_batch(5)


def test_failed_update_preserves_previous_table_version(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="lost"):
        table.merge(
            df,
            lambda combined_df: combined_df.filter(
                F.when(F.col("key") == 2, F.raise_error("lost")).isNull()
            ),
        )
    with pytest.raises(CountMismatch):
        table.replace(df.limit(1), expected_rows=2)
    assert collect_sorted_rows(make_stored_table(spark, tmp_path).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_writer_deletes_only_its_own_stale_partition_versions(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    make_stored_table(spark, tmp_path).replace(df)
    previous_run_fingerprints = get_file_fingerprints(tmp_path)
    table = make_stored_table(spark, tmp_path)
    for _ in range(4):
        table.replace(df)
    assert previous_run_fingerprints.items() <= get_file_fingerprints(tmp_path).items()
    assert len(list_data_files(tmp_path)) == 3


def test_merge_polls_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    table = estimate_table(spark, str(tmp_path / "table"))
    init_estimate_table(table, read_table(spark, awkward_tables, "estimate_responses"))
    polls_df = read_table(spark, awkward_tables, "estimate_polls")
    for batch_id in (1, 0, 1):
        merge_polls(
            table,
            polls_df.filter(F.col("poll_id") % 2 == batch_id),
            f"{tmp_path}/rejected/{batch_id}",
        )

    reference_sql = load_statements()["upsert_visitor_estimates"]
    assert_matches_sql(
        table.read().drop("fetched_at").toArrow(), reference_sql, awkward_tables
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/*")
    assert collect_sorted_rows(rejected_df.select("problem").distinct()) == [
        ("failed",),
        ("malformed",),
    ]


def test_merge_readings_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_tables
):
    table = current_readings_table(spark, str(tmp_path / "table"))
    uploads_df = POLLUTION.read(spark, awkward_tables)
    for batch_id in (1, 0, 1):
        merge_readings(
            table,
            uploads_df.filter(F.col("line_no") % 2 == batch_id),
            f"{tmp_path}/rejected/{batch_id}",
        )

    reference_sql = load_statements()["upsert_pollution_corrections"]
    assert_matches_sql(
        table.read().drop("file_key", "line_no").toArrow(),
        reference_sql,
        awkward_tables,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/*")
    assert collect_sorted_rows(rejected_df.select("reason").distinct()) == [
        ("no_name",),
        ("no_time",),
    ]


def test_apply_revisions_updates_only_affected_readings(spark, tmp_path):
    table = enriched_readings_table(spark, str(tmp_path / "table"))
    rows = [
        (1, "2024-03-01", "A", 1),
        (2, "2024-03-01", "B", 2),
        (3, "2024-03-02", "A", 3),
        (4, "junk", "A", None),
    ]
    existing_df = spark.createDataFrame(
        rows, "line_no bigint, date string, city string, estimated_no_people bigint"
    )
    table.replace(table.read().unionByName(existing_df, allowMissingColumns=True))
    unaffected_files = table.read(["2024-03-02"]).inputFiles()

    revision_rows = [
        ("2024-03-01", "A", None),
        ("2024-03-02", "A", 3),
        ("junk", "A", 9),
        ("2024-03-09", "A", 9),
    ]
    revisions_df = spark.createDataFrame(
        revision_rows, "request_date string, city string, estimated_no_people bigint"
    )
    changes_df = apply_revisions(table, revisions_df, str(tmp_path / "changes"))

    assert collect_sorted_rows(
        changes_df, "line_no", "old_estimate", "new_estimate"
    ) == [
        (1, 1, None),
        (4, None, 9),
    ]
    assert collect_sorted_rows(table.read(), "line_no", "estimated_no_people") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 9),
    ]
    assert table.read(["2024-03-02"]).inputFiles() == unaffected_files


def test_quarantine_separates_undated_rows_and_preserves_row_count(
    spark, tmp_path, awkward_tables
):
    readings_df = POLLUTION.read(spark, awkward_tables)
    rejected_df = quarantine_undated(readings_df, POLLUTION, str(tmp_path))
    dated_df = spark.read.parquet(str(tmp_path / "outcome=dated"))
    assert rejected_df.columns == [*readings_df.columns, "reason"]
    assert dated_df.filter("date IS NULL").count() == 0
    assert dated_df.count() + rejected_df.count() == readings_df.count()


def test_quarantine_starts_writing_before_input_is_exhausted(spark, tmp_path):
    def generate_batches(_):
        yield from [pa.record_batch({"time_nano": ["1", "soon"] * 10_000})] * 5
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("part-*"))) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch(
            {"time_nano": [f"{len(list(tmp_path.rglob('part-*')))} open"]}
        )

    readings_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "time_nano string"
    )
    rejected_df = quarantine_undated(readings_df, POLLUTION, str(tmp_path))
    assert collect_sorted_rows(rejected_df.groupBy("time_nano").count()) == [
        ("2 open", 1),
        ("soon", 50_000),
    ]
