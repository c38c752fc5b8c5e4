"""Spatial interpolation of site values onto a latitude/longitude grid.

Each site is exploded into the grid points within its radius, which avoids a join, and contributions
are partially aggregated before the shuffle. Cost per site is therefore independent of site density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.places import EARTH_RADIUS_KM, distance_km

# Pad index ranges by this many grid steps so that the distance filter decides boundary cases.
_MARGIN_STEPS = 0.01


def _explode_indices_around(
    centre: Column, radius: Column | float, max_count: int
) -> Column:
    """Generate one row per integer within `radius` of `centre`, up to `max_count` rows."""
    first = F.ceil(centre - radius - _MARGIN_STEPS)
    last = F.least(F.floor(centre + radius + _MARGIN_STEPS), first + max_count - 1)
    return F.explode(
        F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
    )


def grid_points_within(
    sites: DataFrame, radius_km: float, steps_per_degree: int
) -> DataFrame:
    """Pair each site with every grid point in range: `lat_index`, `lon_index` and `distance_km`.

    Coordinates are indices divided by `steps_per_degree`. Poles are excluded and longitudes wrap.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    num_lon_steps = 360 * steps_per_degree
    lat_indices = _explode_indices_around(
        latitude * steps_per_degree,
        math.degrees(angular_radius) * steps_per_degree,
        num_lon_steps,
    )
    candidates = sites.withColumn("lat_index", lat_indices).filter(
        F.abs("lat_index") < num_lon_steps // 4
    )

    # Solve the haversine formula for the longitude delta. Near a pole, all longitudes can be in range.
    grid_lat = F.col("lat_index") / steps_per_degree
    lon_term = (
        math.sin(angular_radius / 2) ** 2
        - F.sin(F.radians(grid_lat - latitude) / 2) ** 2
    )
    hav_lon = lon_term / (F.cos(F.radians(grid_lat)) * F.cos(F.radians(latitude)))
    lon_delta = F.degrees(
        2 * F.asin(F.sqrt(F.least(F.greatest(hav_lon, F.lit(0.0)), F.lit(1.0))))
    )
    lon_indices = _explode_indices_around(
        longitude * steps_per_degree, lon_delta * steps_per_degree, num_lon_steps
    )
    wrapped_index = (
        F.pmod(F.col("lon_index") + num_lon_steps // 2, F.lit(num_lon_steps))
        - num_lon_steps // 2
    )
    candidates = candidates.withColumn("lon_index", lon_indices).withColumn(
        "lon_index", wrapped_index
    )

    distance = distance_km(
        latitude, longitude, grid_lat, F.col("lon_index") / steps_per_degree
    )
    return candidates.withColumn("distance_km", distance).filter(
        F.col("distance_km") <= radius_km
    )


def inverse_distance_grid(
    sites: DataFrame,
    value_col: str,
    by: Sequence[str],
    radius_km: float,
    steps_per_degree: int,
    min_distance_km: float,
) -> DataFrame:
    """Interpolate `value_col` per `by` group and grid point using inverse distance weighting.

    Weights are 1 / distance^2, with distance clamped to at least `min_distance_km`. `site_count` is
    the number of sites within `radius_km`.
    """
    weight = 1 / F.greatest("distance_km", F.lit(min_distance_km)) ** 2
    grouped = grid_points_within(sites, radius_km, steps_per_degree).groupBy(
        *by, "lat_index", "lon_index"
    )
    return grouped.agg(
        F.count("*").alias("site_count"),
        (F.sum(weight * F.col(value_col)) / F.sum(weight)).alias(value_col),
    )
