"""End-to-end pollution pipeline: partition uploads by date, then add visitor estimates."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.places import city_of
from airledger.functions.text import column, null_if_empty
from airledger.functions.times import date_prefix
from airledger.operators.estimates import ESTIMATE, add_estimates, build_estimate_lookup
from airledger.operators.groups import weighted_count_if
from airledger.plans.partition import LoadAudit, partition_uploads
from airledger.problems import require_same_count
from airledger.scratch import materialize_with_metrics, temporary_tables
from airledger.sinks.folders import WriteResult, date_in, write_partitions
from airledger.sources.days import Days
from airledger.sources.estimate_service import EstimateService
from airledger.storage import qualify_path, require_disjoint_paths
from airledger.tables import POLLUTION

log = logging.getLogger(__name__)

_ADDED_COLUMNS = ("lookup_date", "city", ESTIMATE)


def _with_lookup_date(df: DataFrame) -> DataFrame:
    row_date = null_if_empty(date_prefix(F.col("time_date")))
    return df.withColumn(
        "lookup_date", F.coalesce(F.col("date").cast("string"), row_date)
    )


def enrich_day_folders(
    spark: SparkSession,
    days_root: str,
    output_root: str,
    service: EstimateService,
    strict: bool = False,
    load: LoadAudit | None = None,
    gzip: bool = False,
) -> WriteResult:
    """Enrich pollution date partitions, overwriting the matching partitions under `output_root`.

    Adds `lookup_date`, `city` and `estimated_no_people`. The lookup date is the partition date or,
    in the null-date partition, the date prefix of the row's `time_date`. If the upstream `load` is
    given, its row count is validated against the input first. `gzip` compresses the output files.
    """
    days_root = qualify_path(spark, days_root)
    output_root = qualify_path(spark, output_root)
    require_disjoint_paths(days_root, output_root)
    days = Days.at(spark, days_root)
    if not days.folders:
        return write_partitions(
            spark.createDataFrame([], "city string, date date"), output_root, "date"
        )

    with temporary_tables():
        df = _with_lookup_date(days.read())
        is_loaded_day = date_in(load.days if load else [])
        dates, counts = materialize_with_metrics(
            df.groupBy("date", "lookup_date").count(),
            stored=F.sum("count"),
            loaded=weighted_count_if(is_loaded_day),
        )
        if load:
            require_same_count("day folders", load.rows, counts["loaded"])
        responses_folder = f"{output_root}/_enrichment/run-{uuid.uuid4().hex}/answers"
        lookup = build_estimate_lookup(
            service.ask(dates.select("lookup_date"), responses_folder, strict)
        )

        with_city = df.withColumn(
            "city", null_if_empty(city_of(F.col("location_name")))
        ).drop(ESTIMATE)
        source_cols = [
            column(name) for name in df.columns if name not in _ADDED_COLUMNS
        ]
        enriched = add_estimates(with_city, lookup, "lookup_date").select(
            *source_cols, *_ADDED_COLUMNS
        )
        needs_repartition = not lookup.is_broadcast
        result = write_partitions(
            enriched, output_root, "date", regroup=needs_repartition, gzip=gzip
        )
    require_same_count("enriched folders", counts["stored"], result.rows)
    log.info("enriched %d rows in %d day folders", result.rows, len(result.days))
    return result


def partition_and_enrich(
    spark: SparkSession,
    source_root: str,
    days_root: str,
    output_root: str,
    service: EstimateService,
    strict: bool = False,
    gzip: bool = False,
) -> tuple[LoadAudit, WriteResult]:
    """Run `partition_uploads` and then `enrich_day_folders`, validating row counts for both.

    Each stage writes every row out as text. With `gzip`, both write `.csv.gz` files.
    """
    require_disjoint_paths(
        qualify_path(spark, source_root), qualify_path(spark, output_root)
    )
    load = partition_uploads(spark, POLLUTION, source_root, days_root, gzip=gzip)
    return load, enrich_day_folders(
        spark, days_root, output_root, service, strict, load, gzip
    )
