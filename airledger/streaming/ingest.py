"""Streaming ingest jobs. They accept arbitrarily late rows and keep no in-memory state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.csv_format import SOURCE_FILE_COLUMN, WRITE_OPTIONS
from airledger.functions.keys import extract_reading_date
from airledger.functions.measures import to_kmh
from airledger.functions.places import city_of
from airledger.functions.text import null_if_empty
from airledger.functions.times import utc_day
from airledger.operators.estimates import ESTIMATE, add_estimates, build_estimate_lookup
from airledger.operators.groups import latest_per_key
from airledger.operators.readings import (
    UPLOAD_ORDER,
    filter_has_name,
    filter_timely,
    upload_delay,
    with_time_columns,
)
from airledger.operators.weather import EXPORT_DELIMITER, clean_weather
from airledger.sinks.batches import append_batch, read_appended
from airledger.sinks.stored_table import StoredTable
from airledger.sources.days import read_partitions
from airledger.sources.estimate_service import EstimateService
from airledger.streaming.arrivals import MAX_DELAY_SECONDS, Arrivals
from airledger.tables import LINEAGE_SCHEMA, POLLUTION

_LATEST_NUM_PARTITIONS = 8
_LATEST_VALUE_COLUMNS = ("reading_time", "temperature", "wind_speed_kmh", *UPLOAD_ORDER)
_AUDIT_COUNT_COLUMNS = ("row_count", "null_date_count", "late_count", "ahead_count")


def start_partitioning(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Append incoming rows to `days` as CSV, adding `_input_file` and partitioning by `date`."""
    stream_df = arrivals.read(spark).drop("uploaded_at")
    data_columns = [name for name in stream_df.columns if name != "file_key"]
    dated_df = stream_df.select(
        *data_columns,
        F.col("file_key").alias(SOURCE_FILE_COLUMN),
        arrivals.feed.date().alias("date"),
    )
    observed_df = dated_df.observe(
        "load",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    )
    writer = observed_df.writeStream.format("csv").options(
        **WRITE_OPTIONS, path=f"{output}/days"
    )
    return [arrivals.start(writer.partitionBy("date"), f"{output}/progress/days")]


def read_partitioned_rows(
    spark: SparkSession, output: str, cell_schema: str
) -> DataFrame:
    """Read the rows committed by `start_partitioning`, using `cell_schema` for the data columns."""
    df = read_partitions(
        spark, f"{output}/days", f"{cell_schema}, {SOURCE_FILE_COLUMN} string"
    )
    date = F.col("date") if "date" in df.columns else F.lit(None)
    return df.withColumn("date", date.cast("date"))


def start_cleaning(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Append cleaned weather readings to `export` as `;`-delimited CSV files with headers."""
    writer = clean_weather(arrivals.read(spark)).writeStream.format("csv")
    writer = writer.options(
        **WRITE_OPTIONS, sep=EXPORT_DELIMITER, path=f"{output}/export"
    )
    return [arrivals.start(writer, f"{output}/progress/export")]


def start_enriching(
    spark: SparkSession,
    arrivals: Arrivals,
    output: str,
    service: EstimateService,
    strict: bool = False,
) -> list[StreamingQuery]:
    """Append pollution readings with their `date`, `city` and estimate to `enriched`.

    Responses are cached in `answers`, and the service is called only for uncached dates. If
    `strict`, an invalid response fails the stream before its batch is appended.
    """
    keyed_df = arrivals.read(spark).withColumns(
        {
            "date": extract_reading_date(F.col("file_key"), F.col("time_date")),
            "city": null_if_empty(city_of(F.col("location_name"))),
        }
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup = build_estimate_lookup(
            service.ask(batch_df.select("date"), f"{output}/answers", strict)
        )
        append_batch(add_estimates(batch_df, lookup), f"{output}/enriched", batch_id)

    return [
        arrivals.start_batches(keyed_df, enrich_batch, f"{output}/progress/enriched")
    ]


def read_enriched_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows appended so far by `start_enriching`."""
    schema = f"{POLLUTION.schema}, date string, city string, {ESTIMATE} bigint"
    return read_appended(spark, f"{output}/enriched", schema)


def get_latest_weather_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `start_latest_weather`."""
    schema = f"name string, reading_time timestamp, temperature double, wind_speed_kmh double, {LINEAGE_SCHEMA}"
    return StoredTable(
        spark,
        f"{output}/latest",
        schema,
        F.pmod(F.xxhash64("name"), _LATEST_NUM_PARTITIONS),
    )


def start_latest_weather(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Upsert each station's latest reading into `latest`. An older reading never overwrites it."""
    table = get_latest_weather_table(spark, output)
    readings_df = filter_timely(filter_has_name(arrivals.read(spark))).withColumns(
        {
            "temperature": F.col("weather_temperature"),
            "wind_speed_kmh": to_kmh(F.col("weather_windspeed")),
        }
    )

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, ["name"], ["reading_time", *UPLOAD_ORDER], _LATEST_VALUE_COLUMNS
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(get_latest_readings(batch_df), get_latest_readings)

    return [
        arrivals.start_batches(readings_df, upsert_batch, f"{output}/progress/latest")
    ]


def get_upload_counts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `start_auditing`."""
    schema = ", ".join(
        [
            "upload_date date",
            *(f"{name} bigint" for name in ("file_count", *_AUDIT_COUNT_COLUMNS)),
        ]
    )
    return StoredTable(
        spark, f"{output}/counts", schema, F.trunc("upload_date", "year")
    )


def start_auditing(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Maintain counts of files and of total, undated, late and early rows per upload date.

    Counts are stored per date and file before being rolled up into `counts`, so a file that spans
    several batches is counted once.
    """
    schema = ", ".join(
        [
            "upload_date date, file_key string",
            *(f"{name} bigint" for name in _AUDIT_COUNT_COLUMNS),
        ]
    )
    file_table = StoredTable(spark, f"{output}/files", schema, F.col("upload_date"))
    daily_table = get_upload_counts_table(spark, output)
    sum_exprs = [F.sum(name).alias(name) for name in _AUDIT_COUNT_COLUMNS]
    conditions = {
        "row_count": F.lit(True),
        "null_date_count": F.col("reading_time").isNull(),
        "late_count": upload_delay() > MAX_DELAY_SECONDS,
        "ahead_count": upload_delay() < 0,
    }
    count_exprs = [
        F.count_if(conditions[name]).alias(name) for name in _AUDIT_COUNT_COLUMNS
    ]
    group_keys = ["upload_date", "file_key"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(*sum_exprs)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if not file_table.has_batch(batch_id):
            file_table.merge(
                batch_df.groupBy(*group_keys).agg(*count_exprs),
                sum_counts,
                batch_id=batch_id,
            )
        files_by_date = file_table.read(file_table.note("last_written") or []).groupBy(
            "upload_date"
        )
        daily_table.upsert(
            files_by_date.agg(F.count("*").alias("file_count"), *sum_exprs),
            ["upload_date"],
        )

    stream_df = with_time_columns(arrivals.read(spark)).withColumn(
        "upload_date", utc_day(F.col("uploaded_at"))
    )
    return [
        arrivals.start_batches(stream_df, update_counts, f"{output}/progress/counts")
    ]
