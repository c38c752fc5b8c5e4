"""Export weather readings as spreadsheet-friendly CSV with ISO timestamps and speeds in km/h."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import decimal_number
from airledger.operators.weather import (
    CLEAN_SCHEMA,
    EXPORT_DELIMITER,
    RAW_COLUMNS,
    clean_weather,
)
from airledger.problems import report_problems
from airledger.scratch import temporary_tables
from airledger.sinks.export import export_csv
from airledger.sources.csv_objects import read_columns
from airledger.sources.csv_scan import Uploads, scan_csv
from airledger.sources.downloads import download_csv
from airledger.sources.http import Client
from airledger.sources.inspection import SPLIT_BYTES
from airledger.sources.objects import list_objects_at
from airledger.storage import pattern_root, qualify_path, require_disjoint_paths

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Export:
    input_columns: list[str]
    preview: list[Row]


@dataclass(frozen=True)
class DownloadExport:
    """The exported `readings`, each with its `download_id`, and the `rejected` downloads."""

    readings: DataFrame
    rejected: DataFrame


def export_weather(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    single_file: bool = True,
    split_bytes: int = SPLIT_BYTES,
    uniform_line_ends: bool = False,
) -> Export:
    """Clean a CSV file, folder or glob and export it as one `;`-delimited file in `output_folder`.

    Overwrites the output folder. Input files larger than `split_bytes` are split across tasks.
    The input is parsed once, for the four required columns; the preview is read from the output.
    Supports LF, CRLF and CR. If no file mixes them, set `uniform_line_ends` to skip an extra scan.
    """
    input_path = qualify_path(spark, input_path)
    output_folder = qualify_path(spark, output_folder)
    require_disjoint_paths(pattern_root(input_path), output_folder)
    with temporary_tables():
        files = list_objects_at(spark, input_path)
        uploads = Uploads.of(files, list(RAW_COLUMNS), split_bytes, uniform_line_ends)
        log.info("input columns: %s", uploads.header)
        export_csv(
            clean_weather(uploads.rows()), output_folder, EXPORT_DELIMITER, single_file
        )
    exported = scan_csv(spark, output_folder, CLEAN_SCHEMA, delimiter=EXPORT_DELIMITER)
    preview = exported.take(PREVIEW_ROWS)
    log.info("first cleaned rows:\n%s", "\n".join(str(tuple(row)) for row in preview))
    return Export(uploads.header, preview)


def export_weather_downloads(
    links: DataFrame,
    output_folder: str,
    client: Client | None = None,
    strict: bool = False,
    single_file: bool = True,
) -> DownloadExport:
    """Like `export_weather`, but download the files in `links` (`download_id`, signed `url`).

    Each file is parsed using its own header. Failed downloads and files missing a required column
    are reported by ID and skipped. With `strict`, they fail the job before anything is written.
    """
    output_folder = qualify_path(links.sparkSession, output_folder)
    files = download_csv(links, RAW_COLUMNS, client or Client())
    rejected = files.filter(F.col("problem").isNotNull()).select(
        "download_id", "problem"
    )
    report_problems(rejected, "rejected downloads", strict)

    raw_df = read_columns(
        files.filter(F.col("problem").isNull()), RAW_COLUMNS, carry=["download_id"]
    )
    numeric_cols = {
        name: decimal_number(F.col(name))
        for name in ("weather_temperature", "weather_windSpeed")
    }
    readings = clean_weather(raw_df.withColumns(numeric_cols), "download_id")
    export_csv(
        readings.drop("download_id"), output_folder, EXPORT_DELIMITER, single_file
    )
    return DownloadExport(readings, rejected)
