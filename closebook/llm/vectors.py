"""Helpers for embeddings, as Spark array columns and as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from closebook.functions.logic import is_true


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its elements are finite numbers."""
    return is_true(F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")))


def quantise_vector(vector: Column, scale: int, offset: int = 0) -> Column:
    """Map each element ``x`` to ``floor(scale * x) + offset``, or null if that overflows a long."""

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(offset))
        )

    return F.transform(vector, quantise_element)


def infer_element_type(df: DataFrame) -> str:
    """Return the type to compute in: ``long`` if ``embedding`` holds integers, else ``double``."""
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    return "long" if is_integral else "double"


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
