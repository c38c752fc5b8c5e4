"""Training and evaluation of the linear models used for forecasting and calibration."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.scratch import materialize

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-3


def fit_linear(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Regress `target` on `feature_cols`, weighted by `weight`. The model adds `prediction`.

    An all-zero row with negligible weight is appended, so a model fitted on empty input predicts 0.
    """
    columns = [*feature_cols, "target"]
    one_row = examples.sparkSession.range(1, numPartitions=1)
    zero_row = one_row.select(*[F.lit(0.0) for _ in columns], F.lit(1e-6))
    train_df = examples.select(
        *[F.col(name).cast("double") for name in [*columns, "weight"]]
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LinearRegression(
            labelCol="target",
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
            solver="normal",
        ),
    ]
    return Pipeline(stages=stages).fit(train_df.union(zero_row))


def log_to_concentration(log_value: Column) -> Column:
    """Invert log1p and clip the result to the valid range for dust readings."""
    return F.least(F.greatest(F.expm1(log_value), F.lit(0.0)), F.lit(1000.0))


def report_errors(
    test_df: DataFrame, label_col: str, prediction_cols: Sequence[str], folder: str
) -> None:
    """Log the mean absolute error of each of `prediction_cols` and write it to `folder`."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col(label_col))).alias(name)
        for name in prediction_cols
    ]
    summary = materialize(test_df.agg(F.count("*").alias("test_rows"), *errors), folder)
    log.info("mean absolute error against %s: %s", label_col, summary.first().asDict())
