"""PCA whitening for embeddings: project onto the principal axes and scale to unit variance.

Tasks compute partial sums and outer products of centred vectors, which Spark then aggregates. Only
the covariance matrix, whose size depends on the dimension alone, is collected to the driver, where
spectrum slicing finds its leading eigenvectors. The transform is a single pass with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import Batches
from airledger.llm.columns import pack_row_struct
from airledger.llm.spectrum import leading_eigenpairs
from airledger.llm.vectors import as_lists, as_matrix
from airledger.scratch import materialize, temporary_tables
from airledger.tasks import extended


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `n` distinct vectors with element-wise totals `sums`.

    `axes` has one row per entry of `variances`, the explained variances in descending order, out of
    `total_variance`. `identity_error` is the largest absolute difference between the identity
    matrix and the covariance of the whitened vectors, measured on the full training set.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first to avoid losing precision when it is large."""
        integer_mean = np.array([total // self.n for total in self.sums])
        return (
            vectors
            - integer_mean
            - np.array([total % self.n / self.n for total in self.sums])
        )

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes.T / np.sqrt(self.variances)


def _valid_vector_length() -> Column:
    """Return the length of `vector`, or null if it is null or contains a null."""
    return F.when(~F.exists("vector", lambda entry: entry.isNull()), F.size("vector"))


def _sum_vectors(vectors: DataFrame) -> tuple[int, ...]:
    entries = vectors.select(F.posexplode("vector").alias("at", "entry"))
    totals = entries.groupBy("at").agg(F.sum(F.col("entry").cast("decimal(28,0)")))
    return tuple(int(total) for _, total in sorted(totals.collect()))


def _compute_covariance(
    vectors: DataFrame,
    model: WhiteningModel,
    transform: Callable[[np.ndarray], np.ndarray],
    dim: int,
) -> np.ndarray:
    """Compute the covariance after `transform`, which must yield centred `dim`-length vectors."""

    def sum_outer_products(batches: Batches) -> Batches:
        products = np.zeros((dim, dim))
        for batch in batches:
            rows = transform(as_matrix(batch["vector"], len(model.sums)))
            products += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(sum_outer_products, "cell bigint, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper = np.zeros((dim, dim))
    upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy() / model.n
    return upper + np.triu(upper, 1).T


def fit_whitening(vectors: DataFrame, components: int = 16) -> WhiteningModel:
    """Fit up to `components` principal axes on the integer array column `vector`.

    Vectors are deduplicated so that duplicates don't bias the axes. Vectors that are null, empty or
    contain a null are dropped, as are those whose length isn't the most common one (ties go to the
    longer length). Zero-variance directions are omitted, so fewer than two distinct vectors yield
    no axes. Axes with equal variance are an arbitrary orthogonal basis. Other columns are ignored.
    """
    with temporary_tables():
        distinct = materialize(
            vectors.select(F.col("vector").cast("array<bigint>")).distinct()
        )
        length_counts = (
            distinct.groupBy(_valid_vector_length().alias("length"))
            .count()
            .filter("length > 0")
        )
        most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
        if most_common is None:
            return WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0))
        train_df = distinct.filter(_valid_vector_length() == most_common.length)
        model = WhiteningModel(
            most_common["count"],
            _sum_vectors(train_df),
            np.zeros((0, most_common.length)),
            np.zeros(0),
        )

        covariance = _compute_covariance(
            train_df, model, model.centred, most_common.length
        )
        variances, axes = leading_eigenpairs(covariance, components)
        model = replace(
            model, axes=axes, variances=variances, total_variance=np.trace(covariance)
        )
        whitened_covariance = _compute_covariance(
            train_df, model, model.whitened, len(axes)
        )
    error = np.abs(whitened_covariance - np.eye(len(axes))).max(initial=0)
    return replace(model, identity_error=float(error))


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace `whitened`, each vector's scaled projection onto the model's axes.

    Rows are dropped if `vector` is null, contains a null or doesn't match the model's dimension.
    Duplicate rows are preserved, and empty input returns no rows.
    """

    def project(batches: Batches) -> Batches:
        for batch in batches:
            whitened = model.whitened(
                as_matrix(batch["row"].field("vector"), len(model.sums))
            )
            yield batch.append_column("whitened", as_lists(whitened))

    # The generator is an optimizer barrier: it stops Spark recomputing the vector per predicate.
    vectors = vectors.withColumn("vector", F.explode(F.array("vector")))
    valid_vectors = vectors.filter(_valid_vector_length() == (len(model.sums) or None))
    rows = valid_vectors.select(pack_row_struct(vectors, ["whitened"]))
    projected = rows.mapInArrow(
        project, extended(rows.schema, "whitened array<double>")
    )
    return projected.select("row.*", "whitened")
