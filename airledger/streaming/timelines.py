"""Streaming sessionization and alerting, where late readings can split or merge earlier results.

State is kept in stored tables instead of executor memory, so open sessions and alerts can be
queried at any time, and readings from a high-volume device are pre-aggregated before the shuffle.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import (
    DAY_SECONDS,
    seconds_between,
    time_bucket_index,
    utc_day,
)
from airledger.operators.lookup import Lookup
from airledger.operators.readings import filter_valid_measure, filter_has_name
from airledger.operators.runs import find_equal_value_runs
from airledger.scratch import materialize_with_metrics
from airledger.sinks.stored_table import StoredTable
from airledger.streaming.arrivals import Arrivals

_SESSION_SCHEMA = (
    "name string, start_time timestamp, end_time timestamp, reading_count bigint"
)
_ALERT_SCHEMA = (
    "name string, raised_at timestamp, cleared_at timestamp, peak_pm25 double"
)
_LEVEL_SCHEMA = "name string, reading_time timestamp, pm25 double"


def _list_partitions_since(table: StoredTable, epoch_seconds: int) -> list[str]:
    """List the partitions on or after the date of `epoch_seconds`, plus the null-date partition."""
    start_date = datetime.date(1970, 1, 1) + datetime.timedelta(
        epoch_seconds // DAY_SECONDS
    )
    return [
        partition for partition in table.parts() if partition >= start_date.isoformat()
    ]


def get_sessions_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `start_sessions`, partitioned by session end date."""
    return StoredTable(
        spark, f"{output}/sessions", _SESSION_SCHEMA, utc_day(F.col("end_time"))
    )


def merge_intervals(intervals_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge intervals with the same `name` that overlap or are at most `max_gap_seconds` apart."""
    window = Window.partitionBy("name").orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        seconds_between(prev_max_end, F.col("start_time")) <= max_gap_seconds, 0
    ).otherwise(1)
    return (
        intervals_df.withColumn("starts", new_session_flag)
        .withColumn("session", F.sum("starts").over(window))
        .groupBy("name", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )


def start_sessions(
    spark: SparkSession, arrivals: Arrivals, output: str, max_gap_seconds: int = 1800
) -> list[StreamingQuery]:
    """Maintain each sensor's sessions of continuous reporting in `sessions`.

    A batch rewrites only the partitions whose sessions end late enough to merge with its readings.
    """
    table = get_sessions_table(spark, output)
    reading_time = F.col("reading_time")

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        # Pre-aggregate: readings in a time bucket of `max_gap_seconds` always share a session.
        buckets_df = (
            filter_has_name(batch_df)
            .groupBy(
                "name", time_bucket_index(reading_time, max_gap_seconds).alias("slot")
            )
            .agg(
                F.min(reading_time).alias("start_time"),
                F.max(reading_time).alias("end_time"),
                F.count("*").alias("reading_count"),
            )
        )
        intervals_df, metrics = materialize_with_metrics(
            buckets_df.drop("slot"), first=F.min(F.unix_seconds("start_time"))
        )
        if metrics["rows"]:
            partitions = _list_partitions_since(
                table, metrics["first"] - max_gap_seconds
            )
            merged_df = merge_intervals(
                table.read(partitions).unionByName(intervals_df), max_gap_seconds
            )
            table.replace(merged_df, partitions, batch_id=batch_id)

    return [arrivals.start_on_time(spark, update_sessions, output, "sessions")]


def get_alerts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `start_alerts`, partitioned by the date of `cleared_at`.

    Open alerts are stored in the null-date partition.
    """
    return StoredTable(
        spark, f"{output}/alerts", _ALERT_SCHEMA, utc_day(F.col("cleared_at"))
    )


def find_alerts(levels_df: DataFrame, raise_above: float) -> DataFrame:
    """Return one alert for each run of consecutive PM2.5 readings above `raise_above`.

    Every input reading must be either above the raise threshold or below the clear threshold.
    """
    flagged_df = levels_df.withColumn("is_high", F.col("pm25") > raise_above)
    runs_df = find_equal_value_runs(
        flagged_df, "name", "reading_time", ["is_high"], peak_of="pm25"
    )
    return runs_df.filter("is_high").select(
        "name",
        F.col("start_time").alias("raised_at"),
        F.col("next_start").alias("cleared_at"),
        F.col("peak").alias("peak_pm25"),
    )


def start_alerts(
    spark: SparkSession,
    arrivals: Arrivals,
    output: str,
    raise_above: float = 50,
    clear_below: float = 35,
) -> list[StreamingQuery]:
    """Maintain each station's PM2.5 alerts in `alerts`, regardless of file arrival order.

    The maximum value per station and timestamp is stored in `levels`, partitioned by date. A batch
    recomputes from those levels only the alerts not yet cleared at its earliest reading.
    """
    alerts_table = get_alerts_table(spark, output)
    reading_time = F.col("reading_time")
    pm25 = F.col("pm25")
    levels_table = StoredTable(
        spark, f"{output}/levels", _LEVEL_SCHEMA, utc_day(reading_time)
    )

    def aggregate_max_pm25(df: DataFrame) -> DataFrame:
        return df.groupBy("name", reading_time).agg(F.max(pm25).alias("pm25"))

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if alerts_table.has_batch(batch_id):
            return
        new_levels_df, metrics = materialize_with_metrics(
            aggregate_max_pm25(filter_has_name(filter_valid_measure(batch_df, "pm25"))),
            first=F.min(F.unix_seconds(reading_time)),
        )
        if not metrics["rows"]:
            return
        levels_table.merge(new_levels_df, aggregate_max_pm25)

        min_reading_time = F.timestamp_seconds(F.lit(metrics["first"]))
        partitions = _list_partitions_since(alerts_table, metrics["first"])
        is_unaffected = F.coalesce(F.col("cleared_at") < min_reading_time, F.lit(False))
        existing_df = alerts_table.read(partitions)
        open_alerts = existing_df.filter(
            ~is_unaffected & (F.col("raised_at") < min_reading_time)
        )
        open_alerts = Lookup.of(open_alerts.select("name", "raised_at"))
        min_raised_at = open_alerts.table.agg(
            F.min(F.unix_seconds("raised_at"))
        ).first()[0]

        levels_df = levels_table.read(
            _list_partitions_since(
                levels_table,
                metrics["first"] if min_raised_at is None else min_raised_at,
            )
        )
        threshold_events_df = levels_df.filter(
            (pm25 > raise_above) | (pm25 < clear_below)
        )
        threshold_events_df = open_alerts.attach(threshold_events_df, "name").filter(
            reading_time >= F.coalesce("raised_at", min_reading_time)
        )
        recomputed_df = find_alerts(threshold_events_df.drop("raised_at"), raise_above)
        alerts_table.replace(
            existing_df.filter(is_unaffected).union(recomputed_df),
            partitions,
            batch_id=batch_id,
        )

    return [arrivals.start_on_time(spark, update_alerts, output, "alerts")]
