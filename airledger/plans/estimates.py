"""Fetch visitor estimates and upsert the service's revisions into the estimate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import parse_strict_date
from airledger.operators.estimates import (
    ESTIMATE,
    city_estimates,
    file_lookup_dates,
    flatten_responses,
    filter_invalid_responses,
)
from airledger.operators.groups import latest_per_key, split_by_time
from airledger.scratch import materialize, scratch_folder, temporary_tables
from airledger.sinks.stored_table import StoredTable
from airledger.sources.estimate_service import EstimateService
from airledger.tables import read_table

_KEY = ("request_date", "city")
_VALUES = (ESTIMATE, "fetched_at", "poll_id")
_TABLE_SCHEMA = f"request_date string, city string, {ESTIMATE} bigint, fetched_at timestamp, poll_id bigint"


def fetch_estimates(
    dates: DataFrame, service: EstimateService, folder: str, strict: bool = False
) -> DataFrame:
    """Fetch estimates for each date and write the flattened result to `entries` under `folder`.

    Raw responses are cached alongside it, so a rerun only requests the dates still missing one.
    """
    with temporary_tables():
        responses = service.ask(dates, f"{folder}/answers", strict)
        return materialize(flatten_responses(responses), f"{folder}/entries")


def plan_requests(
    readings: DataFrame, service: EstimateService, responses_folder: str
) -> DataFrame:
    """Return each lookup date in `readings` with its file count, row count and response status.

    Responses are cached in `responses_folder` for reuse.
    """
    files = file_lookup_dates(readings).dropna(subset="lookup_date")
    dates = materialize(
        files.groupBy("lookup_date").agg(
            F.count("*").alias("file_count"), F.sum("row_count").alias("row_count")
        )
    )
    responses = service.ask(dates.select("lookup_date"), responses_folder)
    return dates.join(
        responses.select(F.col("request_date").alias("lookup_date"), "status"),
        "lookup_date",
    )


def build_city_estimate_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the saved responses, deduplicated to one estimate per date and city."""
    return materialize(
        city_estimates(read_table(spark, data_dir, "estimate_responses")), output
    )


def polled_estimates(polls: DataFrame) -> DataFrame:
    """Return the last entry per `request_date` and `city` from the latest valid poll that has one."""
    entries = flatten_responses(polls, ["request_date", "fetched_at", "poll_id"])
    return latest_per_key(
        entries.dropna(subset="city"),
        _KEY,
        ["fetched_at", "poll_id", "entry_no"],
        _VALUES,
    )


def estimate_table(spark: SparkSession, root: str, by_day: bool = False) -> StoredTable:
    """Return the table of current estimates per date and city, partitioned by month or `by_day`."""
    day = parse_strict_date(F.col("request_date"))
    return StoredTable(
        spark, root, _TABLE_SCHEMA, day if by_day else F.trunc(day, "month")
    )


def as_polls(initial_responses: DataFrame) -> DataFrame:
    """Add a null `fetched_at` and `poll_id` to initial responses so any poll supersedes them."""
    null_cols = {
        "fetched_at": F.lit(None).cast("timestamp"),
        "poll_id": F.lit(None).cast("bigint"),
    }
    return initial_responses.withColumns(null_cols)


def init_estimate_table(table: StoredTable, responses: DataFrame) -> None:
    """Populate `table` from the initial responses."""
    table.replace(as_polls(city_estimates(responses).drop("entry_count")))


def merge_polls(table: StoredTable, polls: DataFrame, rejects_folder: str) -> None:
    """Upsert a batch of polls, and write the failed and malformed ones to `rejects_folder`.

    Deduplication keeps the latest poll, so the merge is idempotent and order-independent.
    """
    filter_invalid_responses(polls).distinct().write.mode("overwrite").parquet(
        rejects_folder
    )
    table.merge(
        polled_estimates(polls),
        lambda df: latest_per_key(df, _KEY, ["fetched_at", "poll_id"], _VALUES),
    )


def upsert_visitor_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Build the estimate table from initial responses, then upsert polls in time-based batches."""
    output = output or scratch_folder(spark, "estimates")
    table = estimate_table(spark, f"{output}/current")
    init_estimate_table(table, read_table(spark, data_dir, "estimate_responses"))
    polls = read_table(spark, data_dir, "estimate_polls")
    for batch_no, batch in enumerate(split_by_time(polls, "fetched_at", batches)):
        merge_polls(table, batch, f"{output}/rejected/batch={batch_no}")
    return table.read().drop("fetched_at")
