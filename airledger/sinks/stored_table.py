"""Parquet tables that are updated per partition and remain readable during writes."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.problems import require_same_count
from airledger.scratch import materialize_with_metrics, temporary_tables
from airledger.storage import (
    TempDirectory,
    list_names,
    literal,
    qualify_path,
    read_marker,
    write_marker,
)

NULL_PARTITION = "none"


class StoredTable:
    """A table under `root`, partitioned by `part`, a date or small number derived from each row.

    An update writes the changed partitions to a new directory, then commits a small marker file
    that maps each partition to its location. An interrupted update therefore leaves the last
    committed snapshot intact. Concurrent writers are not supported. A writer deletes its own stale
    partitions one update later, to protect active readers, and never deletes those of earlier
    runs. All rows with the same key must belong to the same partition.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: Column):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.schema = schema
        self.part = F.coalesce(part.cast("string"), F.lit(NULL_PARTITION))
        self._written: list[tuple[TempDirectory, str]] = []

    def _state(self) -> dict[str, Any]:
        return read_marker(f"{self.root}/_current", {"parts": {}, "notes": {}})

    def parts(self) -> list[str]:
        return sorted(self._state()["parts"])

    def versions(self) -> dict[str, str]:
        """Map each partition to a version identifier that changes on every rewrite."""
        return self._state()["parts"]

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return sorted(part for (part,) in rows.select(self.part).distinct().collect())

    def note(self, name: str) -> Any:
        """Return a commit metadata value, or None.

        The `last_written` entry lists the partitions written by the latest commit.
        """
        return self._state()["notes"].get(name)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this `batch_id` or a later one has already been committed."""
        return self.note("batch_id") is not None and self.note("batch_id") >= batch_id

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        folders = self._state()["parts"]
        return self._scan(
            [folders[part] for part in folders if parts is None or part in parts]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*[literal(f"{self.root}/{folder}") for folder in folders])

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        expected_rows: int | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite `parts` (all by default), and any partition present in `rows`, with `rows`."""
        old_state = self._state()
        folder = TempDirectory(self.root, "data")
        partitioned = rows.withColumn("part", self.part).hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(folder.uri)

        names = list_names(folder.uri, "part=")
        written = {
            name.removeprefix("part="): f"{folder.name}/{name}" for name in names
        }
        if expected_rows is not None:
            require_same_count(
                self.root, expected_rows, self._scan([folder.name]).count()
            )
        retained = {
            part: path
            for part, path in old_state["parts"].items()
            if parts is not None and part not in parts
        }
        new_state = {
            "parts": retained | written,
            "notes": old_state["notes"] | notes | {"last_written": sorted(written)},
        }
        write_marker(f"{self.root}/_current", new_state)

        self._written += [(folder, name) for name in names]
        self._remove_own_parts(
            in_use={*old_state["parts"].values(), *new_state["parts"].values()}
        )

    def _remove_own_parts(self, in_use: set[str]) -> None:
        for folder, name in list(self._written):
            if f"{folder.name}/{name}" not in in_use:
                folder.remove(name)
                self._written.remove((folder, name))

    def _update(
        self,
        updates: DataFrame,
        rewrite: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict,
    ) -> None:
        with temporary_tables():
            updates, stats = materialize_with_metrics(
                updates, parts=F.collect_set(self.part)
            )
            if stats["parts"]:
                self.replace(
                    rewrite(self.read(stats["parts"]), updates), stats["parts"], **notes
                )

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to their existing and new rows."""
        self._update(
            updates, lambda stored, new: combine(stored.unionByName(new)), notes
        )

    def upsert(self, updates: DataFrame, keys: list[str], **notes: Any) -> None:
        """Insert `updates`, replacing existing rows that match on non-null `keys`."""
        self._update(
            updates,
            lambda stored, new: stored.join(new, keys, "left_anti").unionByName(new),
            notes,
        )
