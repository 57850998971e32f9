"""Vector arithmetic as plain column expressions.

Vectors are handled either as a list of scalar columns or as an
``array<double>`` column.  Centroids, projection matrices and scaling
statistics are small, fitted objects; they enter the plan as literals, so the
per-row arithmetic is unrolled into ordinary expressions that stay inside
whole-stage code generation (no Python, no array lambdas, no join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of centroid coordinates (centroids x width) unrolled into one
# expression.  Beyond it, assignment would produce generated methods too large
# to compile; callers then fall back to the vectorised batch path.
MAX_UNROLLED_TERMS = 12_000


def element_columns(array_col: str | Column, width: int) -> list[Column]:
    """The first ``width`` elements of an array column as separate columns."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return [col[i] for i in range(width)]


def as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def squared_distance(cols: Sequence[Column], point: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row vector ``cols`` to a fixed point."""
    if len(cols) != len(point):
        raise ValueError(f"vector width {len(cols)} differs from point width {len(point)}")
    total = None
    for c, p in zip(cols, point):
        diff = c - F.lit(float(p))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def dot(cols: Sequence[Column], weights: Sequence[float]) -> Column:
    """Dot product of the row vector with fixed weights."""
    if len(cols) != len(weights):
        raise ValueError(f"vector width {len(cols)} differs from weight width {len(weights)}")
    total = None
    for c, w in zip(cols, weights):
        term = c * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def norm(cols: Sequence[Column]) -> Column:
    """Euclidean length of the row vector."""
    total = None
    for c in cols:
        total = c * c if total is None else total + c * c
    return F.sqrt(total if total is not None else F.lit(0.0))


def nearest_centroid(cols: Sequence[Column], centroids: Sequence[Sequence[float]],
                     ids: Sequence[int] | None = None) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centroid to the row vector.

    Structs compare field by field, so the least ``(d2, cluster)`` is the
    nearest centroid, and among equally near centroids the one with the lowest
    id.  ``d2`` is the squared Euclidean distance.
    """
    if not centroids:
        raise ValueError("a model needs at least one centroid")
    ids = list(range(len(centroids))) if ids is None else list(ids)
    candidates = [
        F.struct(squared_distance(cols, c).alias("d2"), F.lit(int(i)).alias("cluster"))
        for i, c in zip(ids, centroids)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def unrolled_terms(n_centroids: int, width: int) -> int:
    return n_centroids * width
