"""Fixed-effects regression and day-ahead forecasting of daily PM2.5 per city."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.measures import null_if_out_of_range
from airledger.models.regression import log_to_concentration, fit_linear, report_errors
from airledger.operators.estimates import ESTIMATE, daily_estimates
from airledger.operators.readings import (
    filter_has_city,
    filter_valid_measure,
    filter_valid_time,
    filter_timely,
)
from airledger.reports.cities import daily_means
from airledger.scratch import materialize, materialize_with_metrics, scratch_folder
from airledger.tables import POLLUTION, WEATHER, read_table

REGRESSORS = ("log_visitors", "wind", "temperature")
TEST_DAYS = 7

_CITY_DAY_KEYS = ["city", "date"]
_HISTORY_DAYS = 28
_FULL_DAY_READINGS = 24


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    responses = read_table(spark, data_dir, "estimate_responses")
    return POLLUTION.read(spark, data_dir), WEATHER.read(spark, data_dir), responses


def _with_regressors(
    daily: DataFrame, weather: DataFrame, responses: DataFrame
) -> DataFrame:
    """Left-join the `REGRESSORS` columns on city and date, leaving missing values null."""
    daily_weather = (
        filter_has_city(filter_valid_time(weather))
        .groupBy(*_CITY_DAY_KEYS)
        .agg(
            F.avg(null_if_out_of_range("weather_windspeed")).alias("wind"),
            F.avg(null_if_out_of_range("weather_temperature")).alias("temperature"),
        )
    )
    visitors = daily_estimates(responses).filter(F.col(ESTIMATE) > 0)
    visitors = visitors.select(*_CITY_DAY_KEYS, F.log(ESTIMATE).alias("log_visitors"))
    return daily.join(daily_weather, _CITY_DAY_KEYS, "left").join(
        visitors, _CITY_DAY_KEYS, "left"
    )


def _solve_slopes(scatter: np.ndarray, norms: np.ndarray) -> list[float | None]:
    """Solve for the slopes from the within-city scatter matrix (regressors first, target last)."""
    gram = scatter[:-1, :-1]
    moments = scatter[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    if (scale <= 1e-12 * norms).any() or np.linalg.eigvalsh(
        gram / np.outer(scale, scale)
    )[0] < 1e-12:
        return [None] * len(moments)
    return np.linalg.solve(gram, moments).tolist()


def estimate_visitor_effect(
    pollution: DataFrame, weather: DataFrame, responses: DataFrame
) -> DataFrame:
    """Regress daily PM2.5 on `REGRESSORS` by least squares, with city fixed effects.

    Demeaning by city absorbs the intercepts, leaving only a 4x4 matrix regardless of the number
    of cities. The slopes are null if the solution isn't unique.
    """
    observations = _with_regressors(daily_means(pollution), weather, responses).dropna()
    columns = [*REGRESSORS, "mean_pm25"]
    products = F.array(
        *[F.covar_pop(a, b) * F.count("*") for a in columns for b in columns]
    )
    city_stats = observations.groupBy("city").agg(
        F.count("*").alias("days"),
        products.alias("products"),
        F.array(*[F.sum(F.col(term) * F.col(term)) for term in REGRESSORS]).alias(
            "squares"
        ),
    )

    def sum_elementwise(array_col: str, length: int) -> Column:
        return F.array(
            *[F.coalesce(F.sum(F.col(array_col)[i]), F.lit(0.0)) for i in range(length)]
        )

    count, scatter, squares = city_stats.agg(
        F.sum("days"),
        sum_elementwise("products", len(columns) ** 2),
        sum_elementwise("squares", len(REGRESSORS)),
    ).first()
    slopes = _solve_slopes(
        np.reshape(scatter, (len(columns), len(columns))), np.sqrt(squares)
    )
    rows = [(term, slope, count or 0) for term, slope in zip(REGRESSORS, slopes)]
    return pollution.sparkSession.createDataFrame(
        rows, "term string, coefficient double, observations bigint"
    )


def fit_visitor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor effect on daily PM2.5, controlling for wind, temperature and city."""
    return estimate_visitor_effect(*_read_inputs(spark, data_dir))


def _build_forecast_features(daily: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build the features and log-change target for each city day with data for the previous day."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    prev_day_window = city_window.rangeBetween(-1, -1)
    history_window = city_window.rangeBetween(-_HISTORY_DAYS, -1)
    log_pm25 = F.log1p("actual_pm25")
    coverage = F.least("readings", F.lit(_FULL_DAY_READINGS)) / _FULL_DAY_READINGS
    prev_log_pm25 = F.max(log_pm25).over(prev_day_window)
    prev_coverage = F.max(coverage).over(prev_day_window)
    mean_reversion = (
        F.sum(log_pm25 * coverage).over(history_window)
        / F.sum(coverage).over(history_window)
        - prev_log_pm25
    )

    features = {
        "pull": mean_reversion,
        "thin_day_pull": mean_reversion * (1 - prev_coverage),
    }
    for term in REGRESSORS:
        rolling_mean = F.avg(term).over(history_window)
        features[f"{term}_today"] = F.coalesce(F.col(term) - rolling_mean, F.lit(0.0))
        features[f"{term}_yesterday"] = F.coalesce(
            F.max(term).over(prev_day_window) - rolling_mean, F.lit(0.0)
        )
    # Use a weekend indicator as a proxy for visitors when the service returned no estimate.
    weekend = F.when(
        F.isnull("log_visitors") & (F.weekday("date") >= 5), 1.0
    ).otherwise(0.0)
    features |= {
        "weekend_today": weekend,
        "weekend_yesterday": F.max(weekend).over(prev_day_window),
    }

    extra_columns = {
        "previous_pm25": F.max("actual_pm25").over(prev_day_window),
        "target": log_pm25 - prev_log_pm25,
        "weight": coverage,
    }
    return daily.withColumns(features | extra_columns).dropna(
        subset="previous_pm25"
    ), list(features)


def forecast_dust(
    pollution: DataFrame, weather: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Train a day-ahead model of daily mean PM2.5 and predict the last `TEST_DAYS` days.

    The model predicts the relative change from the previous day: reversion to the city's rolling
    mean, plus weather and visitor effects. Writes `model` under `output`, along with `errors`,
    which compares its test error with a persistence baseline.
    """
    means = filter_has_city(
        filter_timely(filter_valid_measure(pollution, "pm25"))
    ).groupBy(*_CITY_DAY_KEYS)
    means = means.agg(
        F.avg("pm25").alias("actual_pm25"), F.count("*").alias("readings")
    )
    daily, metrics = materialize_with_metrics(
        _with_regressors(means, weather, responses), last_day=F.max("date")
    )
    examples, feature_cols = _build_forecast_features(daily)
    is_test = F.col("date") > F.date_sub(
        F.lit(metrics["last_day"]).cast("date"), TEST_DAYS
    )

    model = fit_linear(examples.filter(~is_test), feature_cols)
    model.write().overwrite().save(f"{output}/model")
    predicted = log_to_concentration(F.log1p("previous_pm25") + F.col("prediction"))
    test_df = model.transform(examples.filter(is_test)).select(
        *_CITY_DAY_KEYS,
        "actual_pm25",
        "previous_pm25",
        predicted.alias("predicted_pm25"),
    )
    test_df = materialize(test_df, f"{output}/test")
    report_errors(
        test_df, "actual_pm25", ["predicted_pm25", "previous_pm25"], f"{output}/errors"
    )
    return test_df


def forecast_city_pm25(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each city's actual PM2.5 and day-ahead forecast for the last week of data."""
    return forecast_dust(
        *_read_inputs(spark, data_dir), output or scratch_folder(spark, "forecast")
    )
