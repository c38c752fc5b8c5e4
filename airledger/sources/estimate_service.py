"""Client for the service that estimates daily visitors per city."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.estimates import parse_responses
from airledger.operators.groups import latest_per_key
from airledger.problems import report_problems
from airledger.scratch import materialize, materialize_with_metrics
from airledger.sources.http import Client, body_text, with_parameter
from airledger.storage import exists, literal, qualify_path

# Inactivity timeout for a request.
TIMEOUT_SECONDS = 10

_SAVED_SCHEMA = (
    "request_date string, status int, body string, problem string, asked_at timestamp"
)
# The date is invalid or unknown to the service, so retrying would not help.
_PERMANENT_ERROR_STATUSES = (400, 404)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest response per date saved by `EstimateService.ask`."""
    saved = spark.read.schema(_SAVED_SCHEMA).parquet(literal(folder))
    return latest_per_key(
        saved, ["request_date"], ["asked_at"], ["status", "body", "problem"]
    )


def read_last_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest response per date saved by `EstimateService.insist`, with its `answer_no`."""
    schema = f"{_SAVED_SCHEMA}, answer_no int, retry_at double"
    if exists(qualify_path(spark, folder)):
        saved = spark.read.schema(schema).parquet(literal(folder))
    else:
        saved = spark.createDataFrame([], schema).limit(0)
    value_columns = ["answer_no", "status", "body", "problem", "retry_at"]
    return latest_per_key(saved, ["request_date"], ["answer_no"], value_columns)


@dataclass(frozen=True)
class EstimateService:
    """Client for `GET endpoint?date=...`. Set `token_source` on `client` for bearer authentication.

    `worth_asking` is the retry filter for `insist`. It receives the latest failed response per
    date, with `request_date`, `answer_no`, `status`, `body` and `problem`, and returns the rows to
    retry. If it is omitted, every failure is retryable.
    """

    endpoint: str
    client: Client = field(default_factory=Client)
    worth_asking: Callable[[DataFrame], DataFrame] | None = None

    def ask(self, dates: DataFrame, folder: str, strict: bool = False) -> DataFrame:
        """Fetch the `status`, `body` and `problem` for each distinct non-null date in `dates`.

        Responses are cached in `folder`. Dates with a cached valid response or permanent error are
        not requested again. Unusable responses are reported, and fail the run if `strict` is set.
        """
        spark = dates.sparkSession
        folder = qualify_path(spark, folder)
        requested = dates.toDF("request_date").dropna().distinct()
        if exists(folder):
            requested = materialize(requested)
            is_final = F.col("problem").isNull() | F.col("status").isin(
                *_PERMANENT_ERROR_STATUSES
            )
            cached = read_saved_responses(spark, folder).filter(is_final)
            self._fetch(requested.join(cached, "request_date", "left_anti"), folder)
            responses = read_saved_responses(spark, folder).join(
                requested, "request_date", "left_semi"
            )
        else:
            self._fetch(requested, folder)
            responses = (
                spark.read.schema(_SAVED_SCHEMA)
                .parquet(literal(folder))
                .drop("asked_at")
            )
        failed = responses.filter(F.col("problem").isNotNull())
        report_problems(failed, "dates without a usable estimate answer", strict)
        return responses

    def insist(
        self,
        dates: DataFrame,
        folder: str,
        attempts: int = 1,
        strict: bool = False,
        wait: bool = True,
    ) -> DataFrame:
        """Fetch like `ask`, but retry each date until it succeeds or `worth_asking` excludes it.

        Each pending date is requested up to `attempts` more times, and only once the backoff delay
        from its last failure has elapsed. The retry time is saved with the response, so it applies
        across runs. If `wait` is false, dates still in backoff are skipped.

        `answer_no` is the 1-based attempt number for a date. It is sent in the idempotency key, so
        the service can distinguish a new attempt from a request replayed by a Spark task retry.
        """
        spark = dates.sparkSession
        backoff = self.client.backoff
        requested = materialize(dates.toDF("request_date").dropna().distinct())
        for _ in range(attempts):
            deadline = backoff.now() + (backoff.longest_seconds if wait else 0)
            due, counts = materialize_with_metrics(
                self._due(requested, folder, deadline)
            )
            if not counts["rows"]:
                break
            self._fetch(due, folder)
        responses = materialize(
            read_last_responses(spark, folder).join(
                requested, "request_date", "left_semi"
            )
        )
        failed = responses.filter(F.col("problem").isNotNull()).drop("retry_at")
        report_problems(failed, "dates without a usable estimate answer", strict)
        return responses

    def _due(self, requested: DataFrame, folder: str, deadline: float) -> DataFrame:
        """Build the next request for each pending date that is eligible to send by `deadline`."""
        cached = read_last_responses(requested.sparkSession, folder)
        failed = cached.filter(F.col("problem").isNotNull()).join(
            requested, "request_date", "semi"
        )
        failed = self.worth_asking(failed) if self.worth_asking else failed
        retries = failed.select(
            "request_date", F.col("answer_no").alias("failures"), "retry_at"
        )
        new_dates = requested.join(cached, "request_date", "anti").withColumn(
            "failures", F.lit(0)
        )
        due = retries.unionByName(new_dates, allowMissingColumns=True)
        due = due.filter(F.isnull("retry_at") | (F.col("retry_at") <= deadline))
        key = F.concat_ws("/", F.url_encode("request_date"), "answer_no")
        return due.withColumn("answer_no", F.col("failures") + 1).withColumn(
            "idempotency_key", key
        )

    def _fetch(self, dates: DataFrame, folder: str) -> None:
        url = with_parameter(self.endpoint, "date", F.col("request_date"))
        raw_responses = self.client.send(dates.withColumn("url", url), TIMEOUT_SECONDS)
        body = F.coalesce(body_text(), "error")
        responses = raw_responses.withColumn("body", body).drop("error", "position")
        validated = parse_responses(responses).select(*responses.columns, "problem")
        validated.withColumn("asked_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(folder)
