"""Enrichment of readings with visitor estimates, and related data quality audits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.places import city_of
from airledger.functions.times import day_of_text
from airledger.operators.estimates import (
    ESTIMATE,
    add_estimates,
    city_estimates,
    daily_estimates,
    build_estimate_lookup,
    file_lookup_dates,
    flatten_responses,
    parse_responses,
    with_row_date_and_city,
)
from airledger.operators.groups import weighted_count_if
from airledger.operators.lookup import Lookup
from airledger.operators.readings import filter_has_city
from airledger.operators.spelling import nearest_names
from airledger.scratch import materialize
from airledger.tables import POLLUTION, read_table

COVERAGE_OUTCOMES = ("no_city", "no_answer", "unknown_city", "null_estimate", "matched")


def read_pollution_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return POLLUTION.read(spark, data_dir), read_table(
        spark, data_dir, "estimate_responses"
    )


def _day_and_city() -> list[Column]:
    return [
        day_of_text(F.col("time_date")).alias("date"),
        city_of(F.col("location_name")).alias("city"),
    ]


def with_visitors(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `date`, `city` and the matching visitor estimate, using each reading's own date."""
    return add_estimates(
        with_row_date_and_city(readings), build_estimate_lookup(responses)
    )


def enrich_pollution_by_row_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pollution reading with the visitor estimate for its city and date."""
    enriched = with_visitors(*read_pollution_and_responses(spark, data_dir))
    return enriched.select("file_key", "line_no", "pm25", "date", "city", ESTIMATE)


def lookup_date_mismatches(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each file's rows not dated on its `lookup_date`, and how many get a wrong estimate."""
    file_dates = Lookup.of(file_lookup_dates(readings).drop("row_count"))
    counts = readings.groupBy("file_key", *_day_and_city()).count()
    counts = file_dates.attach(counts, "file_key").withColumn(
        "date", F.col("date").cast("string")
    )
    lookup = build_estimate_lookup(responses)
    counts = add_estimates(counts, lookup, "date", into="own_estimate")
    counts = add_estimates(counts, lookup, "lookup_date", into="given_estimate")

    date_mismatch = F.col("date").isNotNull() & ~F.col("date").eqNullSafe(
        F.col("lookup_date")
    )
    estimate_mismatch = date_mismatch & ~F.col("own_estimate").eqNullSafe(
        F.col("given_estimate")
    )
    return counts.groupBy("file_key", "lookup_date").agg(
        weighted_count_if(date_mismatch).alias("other_day_rows"),
        weighted_count_if(estimate_mismatch).alias("changed_rows"),
    )


def audit_lookup_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of enriching pollution data by one date per file instead of by row date."""
    return lookup_date_mismatches(*read_pollution_and_responses(spark, data_dir))


def estimate_coverage(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Count readings per day that match an estimate, and the rest by first applicable reason."""
    valid_responses = parse_responses(responses).filter(F.col("problem").isNull())
    counts = (
        readings.groupBy(*_day_and_city())
        .count()
        .withColumn("request_date", F.col("date").cast("string"))
        .join(valid_responses.select("request_date", "status"), "request_date", "left")
        .join(city_estimates(responses), ["request_date", "city"], "left")
    )
    outcome = (
        F.when(F.col("city").isNull() | (F.col("city") == ""), "no_city")
        .when(F.col("status").isNull(), "no_answer")
        .when(F.col("entry_count").isNull(), "unknown_city")
        .when(F.col(ESTIMATE).isNull(), "null_estimate")
        .otherwise("matched")
    )
    return counts.groupBy("date").agg(
        F.sum("count").alias("row_count"),
        *[weighted_count_if(outcome == name).alias(name) for name in COVERAGE_OUTCOMES],
    )


def audit_estimate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_coverage` on the pollution table."""
    return estimate_coverage(*read_pollution_and_responses(spark, data_dir))


def poll_health(polls: DataFrame) -> DataFrame:
    """Count failed, malformed and wrong-date polls, and invalid entries, per request date."""
    city_names = F.array_compact(F.col("entries")["city"])
    poll_stats = parse_responses(polls).select(
        "poll_id",
        "request_date",
        "problem",
        (F.col("for_date") != F.col("request_date")).alias("wrong_date"),
        F.array_size("entries").alias("entries"),
        F.array_size(city_names).alias("named"),
        F.array_size(F.array_distinct(city_names)).alias("names"),
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return (
        poll_stats.distinct()
        .groupBy("request_date")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(F.col("problem") == "failed").alias("failed"),
            F.count_if(F.col("problem") == "malformed").alias("malformed"),
            F.count_if("wrong_date").alias("wrong_date"),
            sum_or_zero(F.col("entries")).alias("entries"),
            sum_or_zero(F.col("entries") - F.col("named")).alias("nameless_entries"),
            sum_or_zero(F.col("named") - F.col("names")).alias("repeated_entries"),
        )
    )


def audit_estimate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `poll_health` on the polls of the estimate service."""
    return poll_health(read_table(spark, data_dir, "estimate_polls"))


def find_unknown_cities(
    readings: DataFrame, responses: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return city names absent from the service's responses, with the best fuzzy match if any."""
    known_cities = materialize(
        flatten_responses(responses).select("city").dropna().distinct()
    )
    city_counts = (
        filter_has_city(readings).groupBy("city").agg(F.count("*").alias("row_count"))
    )
    unknown_cities = materialize(city_counts.join(known_cities, "city", "left_anti"))
    best_matches = nearest_names(
        unknown_cities.select("city"), known_cities, max_distance
    )
    return unknown_cities.join(
        best_matches.withColumnRenamed("text", "city"), "city", "left"
    )


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_unknown_cities` on the pollution table."""
    return find_unknown_cities(*read_pollution_and_responses(spark, data_dir))


def find_visitor_surges(
    responses: DataFrame,
    factor: float = 2,
    lookback_days: int = 28,
    min_values: int = 14,
) -> DataFrame:
    """Return days when a city's estimate reached `factor` times its trailing median, `baseline`."""
    lookback_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    history = daily_estimates(responses).withColumn(
        "earlier",
        F.sort_array(
            F.collect_list(F.col(ESTIMATE).cast("double")).over(lookback_window)
        ),
    )
    count = F.size("earlier")
    middle_values = [
        F.get("earlier", (index / 2).cast("int")) for index in (count - 1, count)
    ]
    baseline = (middle_values[0] + middle_values[1]) / 2
    is_surge = (
        (count >= min_values) & (baseline > 0) & (F.col(ESTIMATE) >= factor * baseline)
    )
    return history.filter(is_surge).select(
        "city", "date", ESTIMATE, baseline.alias("baseline")
    )


def visitor_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a city had at least twice its baseline number of visitors."""
    return find_visitor_surges(read_table(spark, data_dir, "estimate_responses"))
