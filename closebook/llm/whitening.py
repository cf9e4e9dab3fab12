"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The first pass sums the vectors. The second centres them before multiplying, so a large common
offset causes no loss of precision. Each partition accumulates one matrix, and Spark sums these
element-wise. Collected and broadcast data is at most dimensions squared, regardless of row count.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import lengths_to_bounds
from closebook.llm.batches import Batches, Columns, map_batches
from closebook.llm.eigenpairs import EPSILON, leading_eigenpairs
from closebook.llm.vectors import to_padded_matrix, infer_element_type, is_finite_vector
from closebook.llm.workspace import workspace

NUM_COMPONENTS = 16


class Centroid(NamedTuple):
    """The mean of ``count`` vectors, stored as element-wise ``sums``, which are exact for integers."""

    count: int
    sums: np.ndarray

    def subtracted_from(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from the vectors, integer part first to preserve its fractional part."""
        integer_part = np.trunc(self.sums / self.count).astype(self.sums.dtype)
        return (
            vectors
            - integer_part
            - (self.sums - integer_part * self.count) / self.count
        )


class WhiteningModel(NamedTuple):
    """A fitted transform, with unit-length ``components`` as rows, by descending ``variances``.

    ``identity_error`` is the maximum absolute element-wise difference between the identity matrix
    and the covariance of the whitened training vectors, measured over all of them.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return (
            self.centre.subtracted_from(vectors)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def _compute_centroid(vectors: DataFrame) -> Centroid:
    """Compute the centroid of the vectors with the most common length; ties go to the longer."""
    elements = vectors.select(F.size("vector").alias("width"), F.posexplode("vector"))
    sums = elements.groupBy("width", "pos").agg(
        F.sum("col").alias("sum"), F.count("*").alias("n")
    )
    stats = (
        sums.toArrow()
        .sort_by("pos")
        .sort_by([("n", "descending"), ("width", "descending")])
    )
    count, width = (
        stats[name][0].as_py() if len(stats) else 0 for name in ("n", "width")
    )
    return Centroid(count, stats["sum"].to_numpy()[:width])


def _compute_covariance(
    vectors: DataFrame,
    centroid: Centroid,
    transform: Callable[[np.ndarray], np.ndarray],
    dim: int,
) -> np.ndarray:
    """Compute the covariance of the ``dim`` zero-mean coordinates returned by ``transform``."""

    def accumulate_products(batches: Batches) -> Iterator[Columns]:
        products = np.zeros((dim, dim))
        for batch in batches:
            centred = transform(to_padded_matrix(batch["vector"], len(centroid.sums)))
            products += centred.T @ centred
        indices = np.flatnonzero(np.triu(products))
        yield dict(place=indices, product=products.ravel()[indices])

    partial_sums = map_batches(
        vectors, accumulate_products, "place long, product double"
    )
    indices, sums = (
        partial_sums.groupBy("place").agg(F.sum("product")).toArrow().columns
    )
    upper = np.zeros((dim, dim))
    upper.ravel()[indices.to_numpy()] = sums.to_numpy() / centroid.count
    return upper + np.triu(upper, 1).T


def fit_whitening(
    df: DataFrame, num_components: int = NUM_COMPONENTS
) -> WhiteningModel:
    """Fit up to ``num_components`` principal components to the distinct ``embedding`` values.

    Deduplicating keeps repeated vectors from biasing the fit. Covariances are divided by the number
    of distinct vectors. Zero-variance directions cannot be whitened and are dropped, so an empty
    table or a single vector gives no components. Components with equal variance get arbitrary
    orthogonal directions.

    Vectors that are null or empty, contain a null or non-finite element, or differ from the most
    common length are skipped. Other columns are ignored.
    """
    vector = F.col("embedding").cast(f"array<{infer_element_type(df)}>")
    with workspace(df.sparkSession) as ws:
        train_df = ws.table(
            df.filter(is_finite_vector(vector))
            .select(vector.alias("vector"))
            .distinct()
        )
        centroid = _compute_centroid(train_df)
        width = len(centroid.sums)
        if centroid.count < 2:
            return WhiteningModel(centroid, np.empty((0, width)), np.empty(0), 0.0)
        train_df = train_df.filter(F.size("vector") == width)
        covariance = _compute_covariance(
            train_df, centroid, centroid.subtracted_from, width
        )
        variances, components = leading_eigenpairs(
            covariance, min(num_components, centroid.count - 1)
        )
        has_variance = variances > 4 * width * EPSILON * covariance.trace()
        model = WhiteningModel(
            centroid,
            components[has_variance],
            variances[has_variance],
            covariance.trace(),
        )
        whitened_cov = _compute_covariance(
            train_df,
            centroid,
            _broadcast_projection(train_df, model),
            has_variance.sum(),
        )
    return model._replace(
        identity_error=np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0.0)
    )


def _broadcast_projection(
    df: DataFrame, model: WhiteningModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast the model and return a function that applies it within a task.

    Only plain arrays are broadcast, because executors cannot import the model class.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (tuple(model.centre), model[1:])
    )

    def project(vectors: np.ndarray) -> np.ndarray:
        centroid_fields, model_fields = broadcast_model.value
        return WhiteningModel(Centroid(*centroid_fields), *model_fields).apply(vectors)

    return project


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` array column with each ``embedding`` transformed by the model.

    The value is null for vectors that fitting would skip because of their elements or length. An
    existing ``whitened`` column is replaced and all others pass through. Rows are neither shuffled
    nor deduplicated.
    """
    project = _broadcast_projection(df, model)
    width = len(model.centre.sums)

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        whitened = project(to_padded_matrix(vectors.drop_null(), width))
        bounds = lengths_to_bounds(
            vectors.is_valid().to_numpy(zero_copy_only=False) * whitened.shape[1]
        )
        offsets = pa.array(bounds, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    vector = F.col("embedding").cast(f"array<{infer_element_type(df)}>")
    valid_vector = F.when(
        is_finite_vector(vector) & (F.size(vector) == width) & (width > 0), vector
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on the result.
    return df.withColumn("whitened", whiten_udf.asNondeterministic()(valid_vector))


def scaled_squared_distance(vector: Column, centroid: Centroid) -> Column:
    """Return an integer vector's squared distance from the mean, multiplied by the count squared.

    The result is an exact integer, or null if it overflows a long.
    """

    def squared_difference(element: Column, total: Column) -> Column:
        scaled = F.try_subtract(F.try_multiply(element, F.lit(centroid.count)), total)
        return F.try_multiply(scaled, scaled)

    sums = F.lit(centroid.sums.tolist()).cast("array<long>")
    return F.aggregate(
        F.zip_with(vector, sums, squared_difference), F.lit(0).cast("long"), F.try_add
    )
