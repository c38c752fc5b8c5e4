"""Client for the to-do service, which tracks device maintenance work."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.problems import UnusableInput, report_problems
from airledger.scratch import (
    split_into_batches,
    materialize_with_metrics,
    temporary_tables,
)
from airledger.sources.http import (
    Client,
    body_text,
    is_failed_response,
    json_array_items,
    with_parameter,
)
from airledger.storage import exists, literal, qualify_path

# Connect and read timeout for requests to the service.
TIMEOUT_SECONDS = 10

# The service lists the owner as userId, but accepts and echoes it as user_id.
_RECORD_SCHEMA = (
    "id bigint, userId bigint, user_id bigint, title string, completed boolean"
)
_REPLY_SCHEMA = "draft_id bigint, status int, body binary, error string"


def _parse_records(
    responses: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Parse each successful response body as one record. A malformed body fails the job."""
    record = F.from_json(body_text(), _RECORD_SCHEMA, {"mode": "FAILFAST"})
    return responses.withColumn("record", F.when(~is_failed_response(), record)).select(
        *passthrough_columns,
        "record.id",
        F.coalesce("record.userId", "record.user_id").alias("user_id"),
        "record.title",
        "record.completed",
    )


def _materialize_or_raise(
    responses: DataFrame, key: str, is_error: Column
) -> DataFrame:
    materialized, counts = materialize_with_metrics(
        responses, errors=F.count_if(is_error)
    )
    if counts["errors"]:
        errors = materialized.filter(is_error).select(
            key, "status", "error", body_text().alias("body")
        )
        report_problems(
            errors, "requests that the to-do service did not serve", strict=True
        )
    return materialized


def read_created_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record created for each draft from saved responses, without sending requests."""
    responses = spark.read.schema(_REPLY_SCHEMA).parquet(literal(folder))
    return _parse_records(responses.filter(~is_failed_response()), "draft_id")


@dataclass(frozen=True)
class TodoService:
    """Client for a REST collection at `url`, filtered by the query parameter `filter_name`."""

    url: str
    client: Client = field(default_factory=Client)
    filter_name: str = "user_id"

    def fetch_by_user(self, users: DataFrame) -> DataFrame:
        """Fetch the records for each distinct `user_id`, with their `position` in the response.

        A null `user_id` omits the filter and fetches the whole collection, which is split into
        records as it streams in. An HTTP error fails the job.
        """
        filters = users.select(F.col("user_id").alias("filter_user_id")).distinct()
        url = with_parameter(self.url, self.filter_name, F.col("filter_user_id"))
        responses = self.client.send(
            filters.withColumn("url", url),
            TIMEOUT_SECONDS,
            split=json_array_items,
            stop_on_error=True,
        )
        return _parse_records(
            _materialize_or_raise(responses, "filter_user_id", is_failed_response()),
            "filter_user_id",
            "position",
        )

    def fetch_by_id(self, keys: DataFrame) -> DataFrame:
        """Fetch the record for each distinct non-null `todo_id`, with a `found` flag.

        IDs that return 404 are reported. Any other HTTP error fails the job.
        """
        url = F.concat(F.lit(f"{self.url}/"), F.col("todo_id").cast("string"))
        requests = keys.select("todo_id").dropna().distinct().withColumn("url", url)
        is_missing = F.col("status").eqNullSafe(404)
        responses = self.client.send(requests, TIMEOUT_SECONDS)
        materialized = _materialize_or_raise(
            responses, "todo_id", is_failed_response() & ~is_missing
        )
        report_problems(
            materialized.filter(is_missing).select("todo_id"),
            "to-dos not found",
            strict=False,
        )
        return _parse_records(
            materialized, "todo_id", (~is_missing).alias("found")
        ).drop("id")

    def create(
        self, drafts: DataFrame, folder: str, drafts_per_wave: int = 100_000
    ) -> DataFrame:
        """POST distinct drafts with no successful response in `folder`; return all created records.

        Responses are saved after each batch, including those received before an HTTP error, so a
        restart sends only the remaining drafts. Executor loss makes Spark resend part of a batch;
        `draft_id` is sent as the Idempotency-Key so that the service can detect duplicates.
        """
        spark = drafts.sparkSession
        folder = qualify_path(spark, folder)
        fields = F.struct("user_id", "title", "completed")
        pending = drafts.select(
            "draft_id",
            F.to_json(fields, {"ignoreNullFields": "false"}).alias("payload"),
        ).distinct()
        if exists(folder):
            pending = pending.join(
                read_created_records(spark, folder), "draft_id", "left_anti"
            )

        with temporary_tables():
            pending, counts = materialize_with_metrics(pending)
            for batch in split_into_batches(
                pending, counts["rows"], "draft_id", drafts_per_wave
            ) or [pending]:
                self._post(batch, folder)
        return read_created_records(spark, folder)

    def _post(self, drafts: DataFrame, folder: str) -> None:
        requests = drafts.withColumns(
            {
                "url": F.lit(self.url),
                "idempotency_key": F.col("draft_id").cast("string"),
            }
        )
        responses = self.client.send(
            requests, TIMEOUT_SECONDS, stop_on_error=True
        ).drop("position")
        failure = F.struct(
            "draft_id", "status", "error", F.left(body_text(), F.lit(300)).alias("body")
        )
        observation = Observation()
        responses = responses.observe(
            observation, F.min(F.when(is_failed_response(), failure)).alias("failure")
        )
        responses.write.mode("append").parquet(folder)
        if observation.get["failure"]:
            raise UnusableInput(
                f"the to-do service did not take a draft: {observation.get['failure']}"
            )
