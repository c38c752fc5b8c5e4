"""Parse device timestamps independently of the session time zone. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
DAY_NANOS = DAY_SECONDS * 10**9

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_8601_PATTERN = r"^\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"


def matches_timestamp_pattern(text: Column) -> Column:
    """Check whether `text` has the format yyyy-MM-dd HH:mm:ss, without validating its values."""
    return text.rlike(_TIMESTAMP_PATTERN)


def is_digits(text: Column) -> Column:
    return text.rlike(r"^\d+\z")


def _parse_timestamp_ntz(text: Column) -> Column:
    return F.when(
        matches_timestamp_pattern(text) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def time_of_text(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss string as a UTC timestamp."""
    since_epoch = _parse_timestamp_ntz(text) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("bigint"))


def day_of_text(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss string and return its date."""
    return _parse_timestamp_ntz(text).cast("date")


def day_of_text_or_nanos(text: Column) -> Column:
    """Like `day_of_text`, but treat digit-only strings as nanoseconds since the epoch.

    Uses integer division because a double would round a day's last nanosecond into the next day.
    """
    epoch_days = F.call_function("div", text.try_cast("bigint"), F.lit(DAY_NANOS))
    return F.when(
        is_digits(text), F.date_from_unix_date(epoch_days.cast("int"))
    ).otherwise(day_of_text(text))


def parse_strict_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd string as a date."""
    return F.when(
        text.rlike(_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def date_prefix(text: Column) -> Column:
    """Return a timestamp's first ten characters, unparsed, as sent to the estimate service."""
    return F.substring(text, 1, 10)


def iso_text(text: Column) -> Column:
    """Normalize a date or timestamp string to yyyy-MM-ddTHH:mm:ss in UTC.

    More lenient than `time_of_text`: accepts surrounding spaces, a date alone, a `T` separator,
    fractional seconds (truncated), and `Z` or an offset (converted to UTC).
    """
    text = F.trim(text)
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    has_offset = (F.length(text) > len("yyyy-MM-dd")) & sign.isin("+", "-")
    direction = F.when(sign == "-", -1).otherwise(1)
    offset_minutes = F.when(has_offset, direction * (60 * hours + minutes)).otherwise(0)
    utc_time = local_time - F.make_dt_interval(mins=offset_minutes)
    return F.when(
        text.rlike(_ISO_8601_PATTERN) & ~text.startswith("0000"),
        F.replace(utc_time.cast("string"), F.lit(" "), F.lit("T")),
    )


def time_bucket_index(instant: Column, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing `instant`."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(time_bucket_index(instant, DAY_SECONDS).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate `instant` to the UTC hour."""
    return F.timestamp_seconds(time_bucket_index(instant, HOUR_SECONDS) * HOUR_SECONDS)


def hour_of_day(instant: Column) -> Column:
    return F.pmod(time_bucket_index(instant, HOUR_SECONDS), F.lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
