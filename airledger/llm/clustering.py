"""Exact k-means on integer vectors that skips most distance computations as centroids converge.

Each vector keeps a lower bound on its distance to every centroid but its own. When centroids move,
the standard update subtracts the maximum drift from that bound. But a cluster's vectors lie in a
bounding sphere, and a centroid moving past or away from it reduces their distances by much less
(Ryšavý and Hamerly, Geometric methods to accelerate k-means algorithms, 2016). Only vectors that
fail the bound check are compared with all centroids, and the result matches Lloyd's algorithm.

Each iteration is one pass that does not shuffle the vectors. Tasks emit per-cluster statistics.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.llm.batches import Batches
from airledger.llm.columns import pack_row_struct
from airledger.llm.vectors import as_lists, as_matrix
from airledger.scratch import materialize, own_scratch_folder
from airledger.tasks import extended

# Limit on total centroid components (64 MB), since centroids are broadcast to every task.
MAX_CENTROID_ENTRIES = 2**23

# Bounds are doubles, so allow for this much rounding error relative to the distances involved.
_ROUNDING_TOLERANCE = 1e-6
_CLUSTER_STATS_TYPE = (
    "array<struct<cluster:int,size:bigint,scanned:bigint,farthest:bigint,"
    "inertia:decimal(38,0),sums:array<bigint>>>"
)


@dataclass(frozen=True)
class ClusteringResult:
    """The `members` and `clusters`, and how many vectors each pass compared with all centroids."""

    members: DataFrame
    clusters: DataFrame
    scanned: list[int]


@dataclass(frozen=True)
class _Tally:
    """Per-cluster size, maximum and total squared distance, vector sum and full-scan count."""

    sizes: np.ndarray
    farthest: np.ndarray
    inertia: np.ndarray
    sums: np.ndarray
    scanned: np.ndarray

    @classmethod
    def empty(cls, k: int, dimension: int, sum_type: type = np.int64) -> "_Tally":
        sizes, farthest, scanned = np.zeros((3, k), np.int64)
        sums = np.zeros((k, dimension), sum_type)
        return cls(sizes, farthest, np.zeros(k, object), sums, scanned)

    def add(
        self, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray
    ) -> None:
        np.add.at(self.sizes, cluster, 1)
        np.maximum.at(self.farthest, cluster, distance)
        np.add.at(self.inertia, cluster, distance.astype(object))
        np.add.at(self.sums, cluster, vectors)

    def entries(self) -> list[tuple]:
        columns = self.sizes, self.scanned, self.farthest, self.inertia, self.sums
        return [
            (c, *(values[c] for values in columns)) for c in np.flatnonzero(self.sizes)
        ]


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Bound how much closer a centroid moving from `old` to `new` gets to any point in each sphere.

    The problem reduces to the plane through the sphere's centre, `old` and `new`. For a point `s`
    beyond the bisector of `old` and `new`, the decrease is 2 * drift * s divided by the sum of its
    distances to them. That sum is at least twice its distance to the midpoint, so the decrease is
    also at most the drift times the cosine of the smallest angle, measured at the midpoint, between
    the direction of movement and the sphere.
    """
    drift = np.linalg.norm(new - old)
    if not drift:
        return np.zeros(len(centres))
    offsets = centres - (old + new) / 2
    parallel = offsets @ (new - old) / drift
    perpendicular = np.linalg.norm(
        offsets - np.outer(parallel, (new - old) / drift), axis=1
    )
    distance_sum = np.hypot(parallel + drift / 2, perpendicular) + np.hypot(
        parallel - drift / 2, perpendicular
    )

    max_parallel = parallel + radii
    sum_bound = np.where(
        max_parallel < 0,
        distance_sum + 2 * radii,
        np.maximum(distance_sum - 2 * radii, drift),
    )
    bisector_bound = 2 * drift * max_parallel / sum_bound

    offset_norms = np.hypot(parallel, perpendicular)
    half_angle = np.arcsin(
        np.divide(
            radii,
            offset_norms,
            out=np.ones(len(offset_norms)),
            where=radii < offset_norms,
        )
    )
    min_angle = np.where(
        radii < offset_norms, np.arctan2(perpendicular, parallel) - half_angle, 0
    )
    return np.minimum(bisector_bound, drift * np.cos(min_angle.clip(0, np.pi / 2)))


def lower_bound_decrements(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the amount to subtract from each cluster's lower bounds after the centroids move."""
    old, new = old.astype(float), new.astype(float)
    max_drift = np.linalg.norm(new - old, axis=1).max()
    decrements = np.full(len(old), -max_drift)
    for i in range(len(old)):
        decrease = max_distance_decrease(old, radii, old[i], new[i])
        decrease[i] = -max_drift
        decrements = np.maximum(decrements, decrease)
    return decrements + _ROUNDING_TOLERANCE * (max_drift + radii)


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid, squared distance to it and second-nearest distance."""
    squared_norms = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    distances = squared_norms - 2 * vectors @ centroids.T
    nearest = distances.argmin(axis=1)
    rows = np.arange(len(vectors))
    min_distances = distances[rows, nearest]
    distances[rows, nearest] = np.iinfo(np.int64).max
    return nearest, min_distances, np.sqrt(distances.min(axis=1))


def _assign_clusters(model: Broadcast, schema: pa.Schema, batches: Batches) -> Batches:
    """Yield rows with updated `cluster`, `distance` and `lower` bound, then one `tallies` row."""
    centroids, decrements = model.value
    k, dimension = centroids.shape
    stats = _Tally.empty(k, dimension)
    max_component = int((2**60 / dimension) ** 0.5)
    batch_size = max(1, MAX_CENTROID_ENTRIES // k)
    for batch in (
        b.slice(i, batch_size) for b in batches for i in range(0, len(b), batch_size)
    ):
        vectors = as_matrix(batch["vector"], dimension)
        if vectors.min() < -max_component or vectors.max() > max_component:
            raise OverflowError(
                f"squared distances exceed 64 bits for entries beyond {max_component}"
            )
        cluster = batch["cluster"].to_numpy().copy()
        lower_bound = batch["lower"].to_numpy() - decrements[cluster]
        distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
        to_scan = np.flatnonzero(
            np.sqrt(distance) * (1 + _ROUNDING_TOLERANCE) >= lower_bound
        )
        cluster[to_scan], distance[to_scan], lower_bound[to_scan] = _scan(
            vectors[to_scan], centroids
        )
        stats.add(vectors, cluster, distance)
        np.add.at(stats.scanned, cluster[to_scan], 1)
        result_columns = [
            cluster,
            lower_bound,
            distance,
            pa.nulls(len(batch), schema.types[-1]),
        ]
        yield pa.record_batch(
            [batch["row"], batch["vector"], *result_columns], schema.names
        )
    yield pa.RecordBatch.from_pylist([{"tallies": stats.entries()}], schema)


def _aggregate_cluster_stats(state: DataFrame, k: int, dimension: int) -> _Tally:
    """Aggregate the per-task statistics exactly, collecting one row per cluster and component."""
    task_stats = state.select(F.inline("tallies"))
    by_component = task_stats.select(
        "*", F.posexplode("sums").alias("at", "sum")
    ).groupBy("cluster", "at")
    totals = by_component.agg(
        F.sum("size"),
        F.max("farthest"),
        F.sum("inertia"),
        F.sum("scanned"),
        F.sum(F.col("sum").cast("decimal(38,0)")),
    )
    stats = _Tally.empty(k, dimension, object)
    for (
        cluster,
        pos,
        size,
        farthest,
        inertia,
        scanned,
        component_sum,
    ) in totals.toLocalIterator():
        stats.sizes[cluster], stats.farthest[cluster] = size, farthest
        stats.inertia[cluster], stats.scanned[cluster] = int(inertia), scanned
        stats.sums[cluster, pos] = int(component_sum)
    return stats


def _init_centroids(df: DataFrame, k: int, dimension: int, seed: int) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256
    )
    candidates = df.select(sample_key.alias("draw"), "vector").orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in candidates.take(k)], np.int64).reshape(
        -1, dimension
    )


def cluster_vectors(
    vectors: DataFrame, dimension: int, k: int = 16, rounds: int = 3, seed: int = 1
) -> ClusteringResult:
    """Cluster a DataFrame of `vec_id` and integer `vector` around at most `k` integer centroids.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest index, then sets each
    non-empty cluster's centroid to its mean, rounded down. A final assignment follows the last round.

    `members` holds the input rows without `vector`, plus `cluster` and squared `distance`; existing
    columns with those names are replaced. `clusters` has `cluster`, `centroid`, `size` and `inertia`.

    Vectors that are null, contain a null or are not of length `dimension` are dropped. Duplicate rows
    are all counted and returned, and rows with a null id are chosen last as initial centroids. Empty
    input returns no rows. The job fails if a squared distance could overflow 64 bits.
    """
    if min(k, dimension) < 1 or rounds < 0 or k * dimension > MAX_CENTROID_ENTRIES:
        raise ValueError(
            f"k times the dimension must be from 1 to {MAX_CENTROID_ENTRIES}"
        )
    spark = vectors.sparkSession
    vector = F.col("vector").cast("array<bigint>")
    packed_rows = vectors.select(
        pack_row_struct(vectors, ["vector", "cluster", "distance"]), vector
    )
    # Materialize before filtering, or Spark would recompute the vector for each predicate.
    folder = own_scratch_folder(spark, "clusters")
    is_valid = (F.size("vector") == dimension) & ~F.exists(
        "vector", lambda entry: entry.isNull()
    )
    state = materialize(packed_rows, folder.uri).where(is_valid)
    centroids = _init_centroids(state, k, dimension, seed)

    state = state.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("lower"))
    schema = extended(
        state.schema, f"distance bigint, tallies {_CLUSTER_STATS_TYPE}"
    ).toNullable()
    state = state.withColumn("distance", F.lit(0).cast("bigint"))
    decrements = np.zeros(len(centroids))
    stats = _Tally.empty(0, dimension)
    scan_counts = []
    for iteration in range(rounds + 1 if len(centroids) else 0):
        if iteration:
            means = (stats.sums // np.maximum(stats.sizes, 1)[:, None]).astype(np.int64)
            new_centroids = np.where(stats.sizes[:, None] > 0, means, centroids)
            centroids, decrements = new_centroids, lower_bound_decrements(
                centroids, new_centroids, np.sqrt(stats.farthest)
            )
        model = spark.sparkContext.broadcast((centroids, decrements))
        assign = partial(_assign_clusters, model, to_arrow_schema(schema))
        previous_folder = folder
        folder = own_scratch_folder(spark, "clusters")
        checkpoint = materialize(
            state.drop("distance").mapInArrow(assign, schema), folder.uri
        )
        previous_folder.remove()
        state = checkpoint.where("cluster IS NOT NULL").drop("tallies")
        stats = _aggregate_cluster_stats(checkpoint, *centroids.shape)
        scan_counts.append(int(stats.scanned.sum()))

    clusters = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": as_lists(centroids),
        "size": stats.sizes,
        "inertia": pa.array(stats.inertia.tolist(), pa.decimal128(38, 0)),
    }
    members = state.select("row.*", "cluster", "distance")
    return ClusteringResult(
        members, spark.createDataFrame(pa.table(clusters)), scan_counts
    )
