"""Helpers for embedding vectors, as Spark columns and as NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has only finite components. Spark sorts NaN above infinity."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def quantise(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), as a double to avoid integer overflow. Null unless `is_finite`."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return when(is_finite(vector), transform(vector, quantise_component))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
