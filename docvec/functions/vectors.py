"""Validation and cosine similarity for `array<float>` columns.

A vector is *valid* for storage if it has the configured dimension and no null elements.
It is *searchable* if its elements are also finite and not all zero.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SCORE_DECIMALS = 6
SCORE_SCALE = 10**SCORE_DECIMALS


def has_null_element(vector: Column) -> Column:
    """Check for null elements without a higher-order function, which would prevent codegen.

    After removing all zeros, `array_contains(..., 0)` is null if any element is null, else false.
    """
    return F.array_contains(F.array_remove(vector, 0), 0).isNull() & vector.isNotNull()


def is_finite_nonzero(vector: Column) -> Column:
    """Check that the elements are finite and not all zero. Spark orders NaN above infinity."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    return (low > -math.inf) & (high < math.inf) & ((low != 0) | (high != 0))


def _has_size(vector: Column, dim: int | None) -> Column:
    return F.size(vector) > 0 if dim is None else F.size(vector) == dim


def is_valid(vector: Column, dim: int | None) -> Column:
    """Check that the vector can be stored; never null. `dim=None` allows any nonzero length."""
    return vector.isNotNull() & _has_size(vector, dim) & ~has_null_element(vector)


def is_searchable(vector: Column, dim: int | None) -> Column:
    """Check that the vector is valid and its cosine similarity is defined; never null."""
    return is_valid(vector, dim) & is_finite_nonzero(vector)


def vector_status(vector: Column, dim: int | None) -> Column:
    """Return the first matching status: `no_vector`, `wrong_size`, `null_element` or `ok`."""
    return (
        F.when(vector.isNull(), "no_vector")
        .when(~_has_size(vector, dim), "wrong_size")
        .when(has_null_element(vector), "null_element")
        .otherwise("ok")
    )


def round_to_float32(values: Sequence[float]) -> list[float]:
    """Round values to float32, the precision used to store vectors."""
    with np.errstate(over="ignore"):
        return np.asarray(values, dtype=np.float32).tolist()


def normalize_rows(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize equal-length vectors into the rows of a matrix.

    Also return a mask of the rows with a zero or non-finite norm, which are set to zero.
    """
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    undefined = ~np.isfinite(norms) | (norms == 0)
    matrix[undefined], norms[undefined] = 0, 1
    matrix /= norms[:, None]
    return matrix, undefined


def to_fixed_point(scores: np.ndarray) -> np.ndarray:
    """Scale scores by `SCORE_SCALE` and round half away from zero.

    The epsilon prevents floating-point error from rounding exact halves the wrong way.
    """
    return np.trunc(scores * SCORE_SCALE + np.copysign(0.5 + 1e-9, scores))


def cosine_similarity(vector: Column, query: Sequence[float]) -> Column:
    """Return the rounded cosine similarity to a query vector, computed in double precision.

    The result is null for a dimension mismatch, null or non-finite elements, or a zero vector.
    Spark interprets array lambdas per element; one matrix product per Arrow batch is far faster.
    """
    dim = len(query)
    (unit_query,), (query_undefined,) = normalize_rows(
        pa.array([round_to_float32(query)])
    )

    @F.arrow_udf(DoubleType())
    def cosine(vectors: pa.Array) -> pa.Array:
        scores = np.full(len(vectors), np.nan)
        indices = np.flatnonzero(
            pc.list_value_length(vectors).fill_null(0).to_numpy() == dim
        )
        if len(indices) and not query_undefined:
            unit_vectors, undefined = normalize_rows(vectors.take(indices))
            scores[indices[~undefined]] = to_fixed_point(unit_vectors @ unit_query)[
                ~undefined
            ]
        return pa.array(scores / SCORE_SCALE + 0.0, mask=np.isnan(scores))

    return cosine(vector)
