"""Random projection to three dimensions for inspecting clusters.

The basis is a d x 3 matrix whose *rows* are scaled to unit length, so every
input feature gets a unit direction in 3-D (neither orthonormal nor PCA).
The matrix is small and fixed; it enters the plan as literals and each point
is projected by three dot products in one narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from clusterscope.functions.vectors import dot

MAX_BASIS_ROWS = 100_000


@dataclass(frozen=True)
class Basis:
    """Row-normalised projection matrix: one (x, y, z) direction per input dimension."""

    rows: list[tuple[float, float, float]]

    @property
    def width(self) -> int:
        return len(self.rows)


def normalise_rows(rows: list[tuple[float, float, float]]) -> Basis:
    out = []
    for px, py, pz in rows:
        length = (px * px + py * py + pz * pz) ** 0.5
        if length == 0.0:
            raise ValueError("a projection row of length zero has no direction")
        out.append((px / length, py / length, pz / length))
    return Basis(out)


def load_basis(basis: DataFrame, max_rows: int = MAX_BASIS_ROWS) -> Basis:
    """Read ``dim, px, py, pz`` rows (dims 0..d-1) and normalise each row."""
    rows = basis.select("dim", "px", "py", "pz").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"projection basis has more than {max_rows} rows")
    rows.sort(key=lambda r: r["dim"])
    if [r["dim"] for r in rows] != list(range(len(rows))):
        raise ValueError("projection basis must hold dims 0..d-1 once each")
    return normalise_rows([(r["px"], r["py"], r["pz"]) for r in rows])


def project(cols: list[Column], basis: Basis) -> list[Column]:
    """``x, y, z``: the point's coordinates along the three basis columns."""
    if len(cols) != basis.width:
        raise ValueError(f"vector width {len(cols)} differs from basis width {basis.width}")
    return [
        dot(cols, [r[0] for r in basis.rows]).alias("x"),
        dot(cols, [r[1] for r in basis.rows]).alias("y"),
        dot(cols, [r[2] for r in basis.rows]).alias("z"),
    ]
