from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger import storage
from airledger.catalog import write_report
from airledger.scratch import (
    split_into_batches,
    materialize,
    scratch_folder,
    temporary_tables,
)


@pytest.mark.parametrize(
    "path, qualified",
    [
        ("/data/in//", "file:/data/in"),
        ("file:///data/x/../in", "file:/data/in"),
        ("s3a://bucket/in/", "s3a://bucket/in"),
        ("hdfs://names:8020/a b/100%", "hdfs://names:8020/a b/100%"),
        ("s3a://bucket", "s3a://bucket"),
    ],
)
def test_qualify_path_returns_canonical_uri(spark, path, qualified):
    assert storage.qualify_path(spark, path) == qualified


def test_qualify_path_rejects_empty_path(spark):
    with pytest.raises(ValueError, match="required"):
        storage.qualify_path(spark, "")


def test_rejects_overlapping_paths_but_allows_siblings():
    storage.require_disjoint_paths("file:/in", "file:/in_enriched")
    for target in ("file:/a/in", "file:/a/in/out", "file:/a"):
        with pytest.raises(ValueError, match="outside"):
            storage.require_disjoint_paths("file:/a/in", target)


def test_resolved_path_includes_s3_bucket_but_not_hdfs_host(monkeypatch):
    roots = {"s3://bucket/": "bucket", "hdfs://names:8020/": "/"}
    fake_file_system = SimpleNamespace(from_uri=lambda uri: (uri, roots[uri]))
    monkeypatch.setattr(storage, "fs", SimpleNamespace(FileSystem=fake_file_system))
    monkeypatch.setattr(storage, "_file_systems", {})
    assert storage.resolve_file_system("s3a://bucket/a b/100%") == (
        "s3://bucket/",
        "bucket/a b/100%",
    )
    assert storage.resolve_file_system("hdfs://names:8020/a") == (
        "hdfs://names:8020/",
        "/a",
    )


def test_marker_survives_interruption_between_delete_and_rename(tmp_path, monkeypatch):
    marker_uri = f"file:{tmp_path}/new/_marker"
    assert storage.read_marker(marker_uri, "nothing") == "nothing"
    for value in range(3):
        storage.write_marker(marker_uri, value)

    def delete_and_interrupt(staging_uri, uri):
        Path(storage.path_of(uri)).unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(storage, "publish", delete_and_interrupt)
        storage.write_marker(marker_uri, 3)
    assert storage.read_marker(marker_uri) == 2
    storage.write_marker(marker_uri, 4)
    assert storage.read_marker(marker_uri) == 4


def test_scratch_uses_checkpoint_dir_and_deletes_only_temporary_tables(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "x").startswith(
        storage.qualify_path(spark, checkpoint_dir)
    )

    retained_df = materialize(spark.range(3))
    with temporary_tables():
        temp_file = Path(storage.path_of(materialize(spark.range(3)).inputFiles()[0]))
        assert temp_file.exists()
    assert not temp_file.parent.exists()
    assert retained_df.count() == 3


def test_batches_read_disjoint_files(spark):
    with temporary_tables():
        batches = split_into_batches(spark.range(1000), 1000, "id", rows_per_wave=300)
        files_per_batch = [
            set(batch_df.selectExpr("input_file_name()").distinct().collect())
            for batch_df in batches
        ]
        assert (
            sum(batch_df.count() for batch_df in batches) == 1000 and len(batches) == 4
        )
        assert sum(map(len, files_per_batch)) == len(set.union(*files_per_batch))


def test_each_batch_is_balanced_across_all_cores(spark):
    with temporary_tables():
        for batch_df in split_into_batches(
            spark.range(3000), 3000, "id", rows_per_wave=1000
        ):
            partition_counts = (
                batch_df.groupBy(F.spark_partition_id()).count().collect()
            )
            assert len(partition_counts) == spark.sparkContext.defaultParallelism
            assert max(row["count"] for row in partition_counts) < 350


def test_write_report_cleans_up_scratch_tables(
    spark, tmp_path, small_tables, monkeypatch
):
    monkeypatch.setattr(
        "airledger.scratch._shared_root", lambda _: f"file:{tmp_path}/scratch"
    )
    write_report(
        spark, "detect_pollution_spikes", small_tables, str(tmp_path / "report")
    )
    assert list((tmp_path / "scratch").iterdir()) == []
    assert spark.read.parquet(str(tmp_path / "report")).count() > 0
