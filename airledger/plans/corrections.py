"""Apply station corrections and estimate service revisions to stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import parse_strict_date, utc_day
from airledger.operators.estimates import (
    ESTIMATE,
    add_estimates,
    build_estimate_lookup,
    with_row_date_and_city,
)
from airledger.operators.groups import latest_per_key, split_by_time
from airledger.operators.lookup import Lookup
from airledger.operators.readings import (
    UPLOAD_ORDER,
    filter_has_name,
    filter_valid_time,
    with_time_columns,
)
from airledger.plans.estimates import polled_estimates
from airledger.scratch import materialize, scratch_folder
from airledger.sinks.stored_table import StoredTable
from airledger.tables import LINEAGE_SCHEMA, POLLUTION, read_table

_CURRENT_KEY = ("name", "reading_time")
_CURRENT_VALUES = ("location_name", "pm25", "pm10", *UPLOAD_ORDER)
_CURRENT_SCHEMA = (
    "name string, reading_time timestamp, location_name string, pm25 double, pm10 double, "
    + LINEAGE_SCHEMA
)
_ENRICHED_SCHEMA = f"{POLLUTION.schema}, date string, city string, {ESTIMATE} bigint"


def current_readings_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of one pollution reading per station and timestamp, partitioned by day."""
    return StoredTable(spark, root, _CURRENT_SCHEMA, utc_day(F.col("reading_time")))


def merge_readings(table: StoredTable, uploads: DataFrame, rejects_folder: str) -> None:
    """Upsert a batch of uploads; write rows without a name or valid timestamp to `rejects_folder`.

    Deduplication keeps the latest upload, so the merge is idempotent and order-independent. Only
    the affected date partitions are rewritten.
    """
    reason = F.when(F.coalesce(F.col("name") == "", F.lit(True)), "no_name").when(
        F.col("reading_time").isNull(), "no_time"
    )
    rejects = with_time_columns(uploads).select(
        *uploads.columns, reason.alias("reason")
    )
    rejects.dropna(subset="reason").write.mode("overwrite").parquet(rejects_folder)
    table.merge(
        filter_valid_time(filter_has_name(uploads)).select(
            *_CURRENT_KEY, *_CURRENT_VALUES
        ),
        lambda df: latest_per_key(df, _CURRENT_KEY, UPLOAD_ORDER, _CURRENT_VALUES),
    )


def upsert_pollution_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert pollution uploads in time-based batches, keeping one reading per station and time."""
    output = output or scratch_folder(spark, "corrections")
    table = current_readings_table(spark, f"{output}/current")
    uploads = POLLUTION.read(spark, data_dir)
    for batch_no, batch in enumerate(split_by_time(uploads, "uploaded_at", batches)):
        merge_readings(table, batch, f"{output}/rejected/batch={batch_no}")
    return table.read().drop("file_key", "line_no")


def enriched_readings_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of pollution readings with estimates by date and city, partitioned by day."""
    return StoredTable(spark, root, _ENRICHED_SCHEMA, parse_strict_date(F.col("date")))


def apply_revisions(
    table: StoredTable, revisions: DataFrame, changes_folder: str
) -> DataFrame:
    """Update stored estimates from `revisions`, which has one row per `request_date` and `city`.

    Writes and returns the changed readings. Only partitions with changes are rewritten, and only
    after their row count is validated.
    """
    revision_lookup = Lookup.of(
        revisions.select(
            F.col("request_date").alias("date"),
            "city",
            F.struct(ESTIMATE).alias("revision"),
        )
    )
    new_estimate = F.when(F.col("revision").isNull(), F.col(ESTIMATE)).otherwise(
        F.col("revision")[ESTIMATE]
    )

    def join_revisions(partitions: list[str]) -> DataFrame:
        return revision_lookup.attach(table.read(partitions), ["date", "city"])

    changes = join_revisions(table.parts_of(revision_lookup.table)).select(
        "file_key",
        "line_no",
        "date",
        "city",
        F.col(ESTIMATE).alias("old_estimate"),
        new_estimate.alias("new_estimate"),
    )
    changes = materialize(
        changes.filter(~F.col("old_estimate").eqNullSafe(F.col("new_estimate"))),
        changes_folder,
    )
    if changed_partitions := table.parts_of(changes):
        updated = (
            join_revisions(changed_partitions)
            .withColumn(ESTIMATE, new_estimate)
            .drop("revision")
        )
        table.replace(
            updated,
            changed_partitions,
            expected_rows=table.read(changed_partitions).count(),
        )
    return changes


def reenrich_revised_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store readings with their initial estimates, apply polled revisions and return the changes."""
    output = output or scratch_folder(spark, "revisions")
    table = enriched_readings_table(spark, f"{output}/enriched")
    lookup = build_estimate_lookup(read_table(spark, data_dir, "estimate_responses"))
    table.replace(
        add_estimates(with_row_date_and_city(POLLUTION.read(spark, data_dir)), lookup)
    )
    revisions = polled_estimates(read_table(spark, data_dir, "estimate_polls"))
    return apply_revisions(table, revisions, f"{output}/changes")
