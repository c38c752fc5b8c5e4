"""Distance joins and clustering using a 3D grid of cubes as a spatial index.

Inputs have `name`, `latitude` and `longitude`. A Cartesian grid needs no special handling for the
antimeridian or poles, and chord length never exceeds great-circle distance, so no pair is missed.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.places import EARTH_RADIUS_KM, distance_km, to_cartesian
from airledger.operators.components import SMALL_GRAPH_EDGES, connected_components
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize
from airledger.tasks import get_default_parallelism

# Cubes with more points than this are salted into blocks to spread them across tasks.
POINTS_PER_BLOCK = 500

_AXES = ("x", "y", "z")
_CUBES_PER_AXIS = 2**21


def _assign_cubes(locations: DataFrame, side_km: float) -> DataFrame:
    """Add Cartesian coordinates and the ID of the `cube` that contains them."""
    if 2 * EARTH_RADIUS_KM / side_km > _CUBES_PER_AXIS - 8:
        raise ValueError("the distance is too small for the grid")
    indices = [F.floor(F.col(axis) / side_km) for axis in _AXES]
    cube_id = (indices[0] * _CUBES_PER_AXIS + indices[1]) * _CUBES_PER_AXIS + indices[2]
    coordinates = to_cartesian(F.col("latitude"), F.col("longitude"))
    return locations.withColumns(coordinates).withColumn("cube", cube_id)


def _explode_forward_neighbours(max_steps: int) -> Column:
    """Generate a row for this cube and for each neighbour within `max_steps` with a higher ID."""
    deltas = itertools.product(range(-max_steps, max_steps + 1), repeat=3)
    offsets = [(x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z for x, y, z in deltas]
    forward_offsets = F.array(
        *[F.lit(offset).cast("bigint") for offset in offsets if offset >= 0]
    )
    return F.explode(
        F.transform(forward_offsets, lambda offset: F.col("cube") + offset)
    )


def _pair_distance_km() -> Column:
    return distance_km(
        F.col("a.latitude"),
        F.col("a.longitude"),
        F.col("b.latitude"),
        F.col("b.longitude"),
    )


def _blocks_needed(block_size: int) -> Column:
    return F.ceil(F.count("*") / block_size).alias("blocks")


def _prepare_block_join(
    probes: DataFrame, targets: DataFrame, cubes: Lookup
) -> tuple[DataFrame, DataFrame, Column]:
    """Return both sides and the condition for a salted join of probes to targets in `other_cube`."""
    salt = F.pmod(F.xxhash64(*targets.columns), F.col("blocks"))
    targets = cubes.attach(targets, "cube", "inner").withColumn("block", salt)
    probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    )
    # Pairwise comparisons dominate the cost, so small inputs must not be coalesced into few tasks.
    num_partitions = max(
        get_default_parallelism(targets),
        int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        probes.repartition(num_partitions, "other_cube", "block").alias("a"),
        targets.repartition(num_partitions, "cube", "block").alias("b"),
        (F.col("a.other_cube") == F.col("b.cube"))
        & (F.col("a.block") == F.col("b.block")),
    )


def pairs_within(
    locations: DataFrame, radius_km: float, block_size: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return unique location pairs within `radius_km` as `name_a`, `name_b` and `distance_km`."""
    locations = materialize(
        _assign_cubes(locations, radius_km).select(
            "name", "latitude", "longitude", "cube"
        )
    )
    cubes = Lookup.of(locations.groupBy("cube").agg(_blocks_needed(block_size)))
    probes = locations.withColumn("other_cube", _explode_forward_neighbours(1))
    probes = cubes.attach(probes, "other_cube", "inner", cube="other_cube")
    a, b, same_block = _prepare_block_join(probes, locations, cubes)
    is_canonical_pair = (F.col("a.cube") != F.col("b.cube")) | (
        F.col("a.name") < F.col("b.name")
    )
    return a.join(
        b, same_block & is_canonical_pair & (_pair_distance_km() <= radius_km)
    ).select(
        F.least("a.name", "b.name").alias("name_a"),
        F.greatest("a.name", "b.name").alias("name_b"),
        _pair_distance_km().alias("distance_km"),
    )


def _linked_cubes(locations: DataFrame, radius_km: float, block_size: int) -> DataFrame:
    """Return cube pairs with points within `radius_km`. A semi-join stops at the first match."""
    points = locations.select("latitude", "longitude", *_AXES, "cube").distinct()
    bounds = [F.min(axis).alias(f"min_{axis}") for axis in _AXES]
    bounds += [F.max(axis).alias(f"max_{axis}") for axis in _AXES]
    cubes = Lookup.of(points.groupBy("cube").agg(_blocks_needed(block_size), *bounds))

    probes = points.withColumn("other_cube", _explode_forward_neighbours(2)).filter(
        "other_cube != cube"
    )
    probes = cubes.attach(probes, "other_cube", "inner", cube="other_cube")
    bbox_gaps = [
        F.greatest(
            F.col(f"min_{axis}") - F.col(axis),
            F.col(axis) - F.col(f"max_{axis}"),
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    is_near_bbox = F.sqrt(sum(gap * gap for gap in bbox_gaps)) <= radius_km + 1e-6
    a, b, same_block = _prepare_block_join(probes.filter(is_near_bbox), points, cubes)
    matched = a.join(b, same_block & (_pair_distance_km() <= radius_km), "left_semi")
    return matched.select(
        F.col("cube").alias("a"), F.col("other_cube").alias("b")
    ).distinct()


def cluster_by_distance(
    locations: DataFrame,
    radius_km: float,
    block_size: int = POINTS_PER_BLOCK,
    small_graph_edges: int = SMALL_GRAPH_EDGES,
) -> DataFrame:
    """Assign each `name` a `group` by single-linkage clustering with a threshold of `radius_km`.

    Cubes are sized so that all points in a cube are within the threshold. Connected components
    therefore runs on cubes, and point pairs are never generated, even in dense areas.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    locations = materialize(_assign_cubes(locations, 0.99 * chord_km / math.sqrt(3)))
    labels = connected_components(
        _linked_cubes(locations, radius_km, block_size), small_graph_edges
    )
    labelled = Lookup.of(labels).attach(locations, "cube", node="cube")
    return labelled.select("name", F.coalesce("label", "cube").alias("group"))
