"""Feed definitions for the three reading types, and schemas for the input Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.measures import VALID_RANGES
from airledger.functions.times import day_of_text, day_of_text_or_nanos
from airledger.storage import literal

# Lineage columns for an ingested reading: source file, line number and upload time.
LINEAGE_SCHEMA = "file_key string, line_no bigint, uploaded_at timestamp"


@dataclass(frozen=True)
class Feed:
    """The upload columns and event-time column for one device type."""

    name: str
    labels: tuple[str, ...]
    numbers: tuple[str, ...]
    time_column: str = "time_date"
    has_epoch_nanos: bool = False

    @property
    def cells(self) -> list[str]:
        return [*self.labels, *self.numbers]

    @property
    def measures(self) -> list[str]:
        return [name for name in self.numbers if name in VALID_RANGES]

    @property
    def cell_schema(self) -> str:
        return ", ".join(
            [f"{name} string" for name in self.labels]
            + [f"{name} double" for name in self.numbers]
        )

    @property
    def schema(self) -> str:
        return f"{LINEAGE_SCHEMA}, {self.cell_schema}"

    def date(self) -> Column:
        """Return the partition date of a reading, or null if it cannot be parsed."""
        parse_date = day_of_text_or_nanos if self.has_epoch_nanos else day_of_text
        return parse_date(F.col(self.time_column))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, f"{self.name}_readings")


WEATHER = Feed(
    "weather",
    labels=("name", "time_date", "location_name"),
    numbers=(
        "weather_temperature",
        "weather_windspeed",
        "weather_winddeg",
        "weather_humidity",
    ),
)
SENSOR = Feed(
    "sensor",
    labels=("name", "time_date", "location_name"),
    numbers=("temperature", "humidity", "dust"),
)
POLLUTION = Feed(
    "pollution",
    labels=("name", "time_nano", "time_date", "location_name"),
    numbers=("location_latitude", "location_longitude", "pm25", "pm10"),
    time_column="time_nano",
    has_epoch_nanos=True,
)
FEEDS = {feed.name: feed for feed in (WEATHER, SENSOR, POLLUTION)}

SCHEMAS = {
    "weather_readings": WEATHER.schema,
    "sensor_readings": SENSOR.schema,
    "pollution_readings": POLLUTION.schema,
    "trial_sensor_readings": SENSOR.schema,
    "trial_pollution_readings": POLLUTION.schema,
    "estimate_responses": "request_date string, status int, body string",
    "estimate_polls": (
        "poll_id bigint, request_date string, fetched_at timestamp, status int, body string"
    ),
    "stored_objects": "object_key string, modified_at timestamp, body binary",
    "object_requests": "request_id bigint, object_key string",
    "weather_downloads": "download_id bigint, url string, status int, body binary",
    "todos": "id bigint, user_id bigint, title string, completed boolean",
    "todo_lookups": "lookup_id bigint, user_id bigint, todo_id bigint",
    "todo_drafts": "draft_id bigint, user_id bigint, title string, completed boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal(f"{data_dir}/{name}.parquet")
    )
