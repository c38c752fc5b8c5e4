"""Range validation and unit conversion for measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_METRE_PER_SECOND = 3.6

# Bounds are inclusive. Devices send error codes such as -999 and 9999 in place of a value.
VALID_RANGES = {
    "weather_temperature": (-60, 60),
    "weather_windspeed": (0, 100),
    "weather_winddeg": (0, 360),
    "weather_humidity": (0, 100),
    "temperature": (-60, 60),
    "humidity": (0, 100),
    "dust": (0, 1000),
    "pm25": (0, 1000),
    "pm10": (0, 1000),
}

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def is_valid(measure: str) -> Column:
    """Check whether the column is within its valid range. NaN and infinities are invalid."""
    return F.col(measure).between(*VALID_RANGES[measure])


def null_if_out_of_range(measure: str) -> Column:
    """Replace out-of-range values with null so that aggregates ignore them."""
    return F.when(is_valid(measure), F.col(measure))


def to_kmh(metres_per_second: Column) -> Column:
    return metres_per_second * KMH_PER_METRE_PER_SECOND


def compass_sector(degrees: Column) -> Column:
    """Return the 45-degree sector centred on the nearest compass point, lower bound inclusive."""
    edges_passed = sum(
        (degrees >= 22.5 + 45 * n).cast("int") for n in range(len(COMPASS_SECTORS))
    )
    return F.get(F.lit(list(COMPASS_SECTORS)), edges_passed % len(COMPASS_SECTORS))
