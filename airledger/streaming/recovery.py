"""Streaming enrichment that recovers from estimate service failures.

A reading whose date has no valid response stays pending, whereas `start_enriching` would give it a
permanent null estimate. Each step retries the pending dates and emits the readings whose request
succeeds. A step is committed once it is recorded in the pending table's metadata, so whenever a run
stops, each consumed reading is either pending or enriched, never both.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.keys import extract_reading_date
from airledger.functions.places import city_of
from airledger.operators.estimates import ESTIMATE, add_estimates, build_estimate_lookup
from airledger.operators.lookup import Lookup
from airledger.scratch import temporary_tables
from airledger.sinks.batches import append_batch, read_appended
from airledger.sinks.stored_table import StoredTable
from airledger.sources.estimate_service import EstimateService, read_last_responses
from airledger.streaming.arrivals import Arrivals
from airledger.tables import POLLUTION

_PENDING_NUM_PARTITIONS = 16
_PENDING_SCHEMA = f"{POLLUTION.schema}, date string, city string"


def _get_pending_table(spark: SparkSession, output: str) -> StoredTable:
    partition_expr = F.pmod(F.xxhash64("date"), _PENDING_NUM_PARTITIONS)
    return StoredTable(spark, f"{output}/held", _PENDING_SCHEMA, partition_expr)


@dataclass(frozen=True)
class _RecoveryProcessor:
    held: StoredTable
    output: str
    service: EstimateService
    strict: bool = False
    attempts: int = 1
    wait: bool = False

    def take(self, batch_df: DataFrame, **metadata: int) -> None:
        """Enrich new and pending readings where possible, and store the rest as pending."""
        pending_table = self.held
        pending_df = self.held.read()
        combined_df = pending_df.unionByName(batch_df, allowMissingColumns=True).select(
            *pending_df.columns
        )
        responses_df = self.service.insist(
            combined_df.select("date"),
            f"{self.output}/answers",
            self.attempts,
            self.strict,
            self.wait,
        )
        valid_responses_df = responses_df.filter(F.isnull("problem"))
        resolved_dates = Lookup.of(
            valid_responses_df.select(F.col("request_date").alias("date"), "answer_no")
        )

        step = (pending_table.note("step") or 0) + 1
        ready_df = resolved_dates.attach(combined_df, "date").filter(
            "date IS NULL OR answer_no IS NOT NULL"
        )
        append_batch(
            add_estimates(ready_df, build_estimate_lookup(valid_responses_df)),
            f"{self.output}/enriched",
            step,
        )

        def filter_unresolved(df: DataFrame) -> DataFrame:
            return resolved_dates.attach(df.dropna(subset="date"), "date", "left_anti")

        recovered_dates_df = resolved_dates.attach(
            pending_df, "date", "left_semi"
        ).select("date")
        partitions = pending_table.parts_of(
            recovered_dates_df.union(filter_unresolved(batch_df).select("date"))
        )
        candidates_df = pending_table.read(partitions).unionByName(
            batch_df, allowMissingColumns=True
        )
        pending_table.replace(
            filter_unresolved(candidates_df).select(*pending_df.columns),
            partitions,
            step=step,
            **metadata,
        )


def start_recovering(
    spark: SparkSession,
    arrivals: Arrivals,
    output: str,
    service: EstimateService,
    strict: bool = False,
) -> list[StreamingQuery]:
    """Append pollution readings with their estimates to `enriched`, or buffer them in `held`.

    Each batch sends one request per date that has no valid response yet, skipping dates still in
    backoff rather than sleeping. Undated readings are emitted immediately.
    If `strict`, an invalid response fails the stream before any of its batch is written.
    """
    processor = _RecoveryProcessor(
        _get_pending_table(spark, output), output, service, strict
    )
    keyed_df = arrivals.read(spark).withColumns(
        {
            "date": extract_reading_date(F.col("file_key"), F.col("time_date")),
            "city": city_of(F.col("location_name")),
        }
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not processor.held.has_batch(batch_id):
            processor.take(batch_df, batch_id=batch_id)

    return [
        arrivals.start_batches(keyed_df, enrich_batch, f"{output}/progress/enriched")
    ]


def retry_pending(
    spark: SparkSession, output: str, service: EstimateService, attempts: int = 1
) -> None:
    """Retry the pending readings up to `attempts` times, without waiting for another batch.

    Sleeps for the backoff between attempts. Must not be called while the stream is running.
    """
    pending_table = _get_pending_table(spark, output)
    if pending_table.parts():
        with temporary_tables():
            _RecoveryProcessor(
                pending_table, output, service, attempts=attempts, wait=True
            ).take(pending_table.read(parts=[]))


def read_recovered_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched readings. `answer_no` identifies the valid response for their date."""
    schema = f"{_PENDING_SCHEMA}, answer_no int, {ESTIMATE} bigint"
    last_step = _get_pending_table(spark, output).note("step") or 0
    return read_appended(spark, f"{output}/enriched", schema, up_to=last_step)


def read_pending_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the pending readings with the `status` and `body` of their date's last response."""
    failed_df = read_last_responses(spark, f"{output}/answers").filter(
        F.col("problem").isNotNull()
    )
    last_errors_df = failed_df.select(
        F.col("request_date").alias("date"), "status", "body"
    )
    return Lookup.of(last_errors_df).attach(
        _get_pending_table(spark, output).read(), "date"
    )
