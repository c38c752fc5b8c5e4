"""Parse JSON responses from the visitor estimate service into a lookup table.

A response has a `request_date`, an HTTP `status` and a `body` such as
`{"for_date": "2024-03-01", "info": [{"name": "Novi Sad", "estimated_no_people": 1200}]}`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.keys import extract_reading_date
from airledger.functions.places import city_of
from airledger.functions.times import date_prefix, parse_strict_date
from airledger.operators.lookup import Lookup

ESTIMATE = "estimated_no_people"

# from_json coerces numbers to strings, so string fields are read as variants to check their type.
# The envelope distinguishes null from empty bodies and captures type mismatches as corrupt records.
_ENVELOPE_SCHEMA = """
    bodies array<struct<
        for_date: variant, info: array<struct<name: variant, estimated_no_people: bigint>>>>,
    _corrupt_record string
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_json_value(body: Column) -> Column:
    """Check that `body` is exactly one JSON value with no trailing content.

    Spark's parsers ignore anything after the first value, so the body is wrapped in an array.
    Appending an element increases the array's length unless the body closes the array early.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(suffix)))

    return (wrapped_array_length("]") == 1) & (wrapped_array_length(",0]") == 2)


def _is_text_or_absent(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def _is_valid_entry(entry: Column) -> Column:
    return entry.isNotNull() & _is_text_or_absent(entry["name"])


def _cast_entry(entry: Column) -> Column:
    return F.struct(
        entry["name"].try_cast("string").alias("city"), entry[ESTIMATE].alias(ESTIMATE)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add `problem` ('failed', 'malformed' or null), plus `for_date` and `entries` if valid."""
    is_success = F.col("status") < 400
    wrapped_body = F.concat(F.lit('{"bodies": ['), "body", F.lit("]}"))
    is_json = is_success & _is_one_json_value(F.col("body"))
    parsed = F.when(is_json, F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON))

    envelope = F.col("envelope")
    payload = F.get(envelope["bodies"], 0)
    is_well_formed = (
        envelope["_corrupt_record"].isNull()
        & payload.isNotNull()
        & _is_text_or_absent(payload["for_date"])
        & (payload["info"].isNull() | F.forall(payload["info"], _is_valid_entry))
    )
    error_type = (
        F.when(is_well_formed, None).when(is_success, "malformed").otherwise("failed")
    )
    is_valid = F.col("problem").isNull()
    return (
        responses.withColumn("envelope", parsed)
        .withColumn("problem", error_type)
        .withColumns(
            {
                "for_date": F.when(is_valid, payload["for_date"].try_cast("string")),
                "entries": F.when(is_valid, F.transform(payload["info"], _cast_entry)),
            }
        )
        .drop("envelope")
    )


def filter_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return failed or malformed responses, with the error type in `problem`."""
    parsed = parse_responses(responses)
    return parsed.filter(F.col("problem").isNotNull()).select(
        *responses.columns, "problem"
    )


def flatten_responses(
    responses: DataFrame, keys: Sequence[str] = ("request_date",)
) -> DataFrame:
    """Explode valid responses into one row per entry, including duplicate and missing names.

    `date` is the date reported by the service, which may differ from the requested date.
    """
    entries = parse_responses(responses).select(
        *keys, "for_date", F.posexplode_outer("entries").alias("index", "entry")
    )
    # A plain posexplode would make Spark re-parse every body just to check for entries.
    return entries.filter(F.col("index").isNotNull()).select(
        *keys,
        (F.col("index") + 1).alias("entry_no"),
        F.col("for_date").alias("date"),
        "entry.*"
    )


def city_estimates(responses: DataFrame) -> DataFrame:
    """Return the last entry's estimate for each `request_date` and `city`, even if it is null."""
    return (
        flatten_responses(responses)
        .filter(F.col("city").isNotNull())
        .groupBy("request_date", "city")
        .agg(
            F.max_by(ESTIMATE, "entry_no").alias(ESTIMATE),
            F.count("*").alias("entry_count"),
        )
    )


def daily_estimates(responses: DataFrame) -> DataFrame:
    """Return non-null estimates by `city` and `date`, for requests with a valid date."""
    estimates = city_estimates(responses).withColumn(
        "date", parse_strict_date(F.col("request_date"))
    )
    return estimates.select("city", "date", ESTIMATE).dropna()


def build_estimate_lookup(responses: DataFrame) -> Lookup:
    """Build a lookup of `city_estimates` for use with `add_estimates`."""
    return Lookup.of(city_estimates(responses).drop("entry_count"))


def add_estimates(
    readings: DataFrame, lookup: Lookup, date_col: str = "date", into: str = ESTIMATE
) -> DataFrame:
    """Left-join estimates on `city` and the date string. Unmatched rows get a null estimate."""
    return lookup.attach(
        readings, [date_col, "city"], request_date=date_col, **{ESTIMATE: into}
    )


def with_row_date_and_city(readings: DataFrame) -> DataFrame:
    """Add the join keys for looking up each reading by its own date: `date` (string) and `city`."""
    return readings.withColumns(
        {
            "date": date_prefix(F.col("time_date")),
            "city": city_of(F.col("location_name")),
        }
    )


def file_lookup_dates(readings: DataFrame) -> DataFrame:
    """Return each `file_key` with its `row_count` and the `lookup_date` used to enrich its rows.

    The date comes from the file key, falling back to the date prefix of the file's first row.
    """
    file_stats = readings.groupBy("file_key").agg(
        F.min_by("time_date", "line_no").alias("first_time"),
        F.count("*").alias("row_count"),
    )
    lookup_date = extract_reading_date(F.col("file_key"), F.col("first_time"))
    return file_stats.select("file_key", lookup_date.alias("lookup_date"), "row_count")
