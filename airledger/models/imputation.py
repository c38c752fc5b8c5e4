"""Imputation of visitor counts missing from the estimate service's responses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.times import parse_strict_date
from airledger.operators.estimates import ESTIMATE, daily_estimates
from airledger.scratch import materialize, materialize_with_metrics, scratch_folder
from airledger.tables import read_table

log = logging.getLogger(__name__)

# Days of the month divisible by this are held out as the test set.
HOLD_OUT_STEP = 10
MIN_KNOWN_DAYS = 10

# Clip log-scale residuals, since outliers such as festivals or zeros say little about the next day.
_MAX_RESIDUAL = 0.4


def _is_held_out() -> Column:
    return F.dayofmonth("date") % HOLD_OUT_STEP == 0


def _build_city_calendars(responses: DataFrame) -> DataFrame:
    """Build one row per requested date and city with enough history, including `known_people`."""
    requested_dates = (
        responses.select(parse_strict_date(F.col("request_date")).alias("date"))
        .dropna()
        .distinct()
    )
    observed = daily_estimates(responses).withColumnRenamed(ESTIMATE, "known_people")
    training_counts = observed.filter(~_is_held_out()).groupBy("city").count()
    cities = training_counts.filter(F.col("count") >= MIN_KNOWN_DAYS)
    # Safe to collect: the service has only one response per calendar day.
    dates = F.lit([date for (date,) in requested_dates.collect()]).cast("array<date>")
    calendars = cities.select("city", F.explode(dates).alias("date"))
    return calendars.join(observed, ["city", "date"], "left")


def predict_visitors(responses: DataFrame) -> DataFrame:
    """Return `predicted_people` and the baseline `training_median` per city and requested date.

    Each prediction is the city's weekday or weekend median, adjusted by the residuals of the
    previous and next days. The lag-1 autoregressive coefficient is estimated from the data.
    """
    training_visitors = F.when(~_is_held_out(), F.col("known_people"))
    log_visitors = F.when(
        training_visitors.isNotNull(), F.log1p(F.greatest(training_visitors, F.lit(0)))
    )
    city_window = Window.partitionBy("city")
    log_median = F.coalesce(
        F.median(log_visitors).over(Window.partitionBy("city", F.weekday("date") >= 5)),
        F.median(log_visitors).over(city_window),
    )
    daily = _build_city_calendars(responses).withColumns(
        {
            "usual": log_median,
            "training_median": F.median(training_visitors).over(city_window),
        }
    )

    residual = log_visitors - F.col("usual")
    clipped_residual = F.when(
        residual.isNotNull(),
        F.greatest(F.least(residual, F.lit(_MAX_RESIDUAL)), F.lit(-_MAX_RESIDUAL)),
    )
    date_window = city_window.orderBy(F.unix_date("date"))
    daily = daily.withColumn("surprise", clipped_residual).withColumns(
        {
            "before": F.max("surprise").over(date_window.rangeBetween(-1, -1)),
            "after": F.max("surprise").over(date_window.rangeBetween(1, 1)),
        }
    )
    slope = F.try_divide(
        F.sum(F.col("surprise") * F.col("before")), F.sum(F.col("surprise") ** 2)
    )
    daily, metrics = materialize_with_metrics(daily, carry_over=slope)

    ar_coefficient = metrics["carry_over"] or 0.0
    adjustment = F.coalesce(
        (F.col("before") + F.col("after")) * (ar_coefficient / (1 + ar_coefficient**2)),
        F.coalesce("before", "after", F.lit(0.0)) * ar_coefficient,
    )
    predicted = F.greatest(F.expm1(F.col("usual") + adjustment), F.lit(0.0))
    return daily.select(
        "city",
        "date",
        "known_people",
        predicted.alias("predicted_people"),
        "training_median",
    )


def impute(responses: DataFrame, output: str) -> DataFrame:
    """Write the imputed `lookup` table and the holdout `errors` under `output`.

    Returns the predictions for the held-out days and for those without an estimate.
    """
    predictions = predict_visitors(responses)
    is_missing = F.isnull("known_people")
    filled = F.coalesce("known_people", F.round("predicted_people").try_cast("bigint"))
    imputed = predictions.select(
        "city", "date", filled.alias(ESTIMATE), is_missing.alias("is_predicted")
    )
    imputed.write.mode("overwrite").parquet(f"{output}/lookup")

    errors = [
        F.percentile_approx(F.abs(F.col(name) / F.col("known_people") - 1), 0.5).alias(
            name
        )
        for name in ("predicted_people", "training_median")
    ]
    test_df = predictions.filter(_is_held_out() & (F.col("known_people") > 0))
    summary = materialize(
        test_df.agg(F.count("*").alias("test_rows"), *errors), f"{output}/errors"
    )
    log.info("median relative error on held-out days: %s", summary.first().asDict())
    return predictions.filter(_is_held_out() | is_missing).drop("training_median")


def impute_visitor_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict visitor counts for days without a service estimate and for held-out test days."""
    responses = read_table(spark, data_dir, "estimate_responses")
    return impute(responses, output or scratch_folder(spark, "imputation"))
