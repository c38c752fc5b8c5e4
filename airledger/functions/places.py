"""Address parsing and geospatial expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _extract_address_part(address: Column, position: int) -> Column:
    has_part = F.substring_index(address, ",", position - 1) != address
    part = F.substring_index(F.substring_index(address, ",", position), ",", -1)
    return F.when(has_part, F.btrim(part, F.lit(WHITESPACE)))


def city_of(address: Column) -> Column:
    """Extract the trimmed city from `street, city, country`; null if there is no comma."""
    return _extract_address_part(address, 2)


def country_of(address: Column) -> Column:
    """Extract the trimmed country from `street, city, country`; null without a second comma."""
    return _extract_address_part(address, 3)


def has_gps_fix(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are valid. Devices without a GPS fix report (0, 0)."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in km, avoiding antimeridian and pole discontinuities."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
