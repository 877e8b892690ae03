"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a tall matrix X that only tasks see. Each step takes a
direction v and lets all tasks form their part of u = Xv and of Xᵀu in one pass.
Directions on both sides are kept orthogonal to all earlier ones, so X turns into
a small bidiagonal matrix on the driver. Its singular values and vectors are the
deviations and components of all vectors.

Every u is X times a short vector, so tasks compute earlier ones again from that
instead of storing a column for each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored

#: A component needs at least this part of the largest deviation; less is rounding.
LEAST_DEVIATION = 1e-10
LARGEST_ENTRY = 2**40


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int, shift: int) -> DataFrame:
    """``vectors`` with ``points``: each entry times ``scale``, rounded down, plus ``shift``.

    Vectors that are null, or hold null or non-finite entries, are left out, and so
    are those of another length than most (of the longest, if that is undecided).
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    entry = lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(LARGEST_ENTRY))), F.lit(-float(LARGEST_ENTRY)))).cast("long") + shift
    return usable.where(F.size(vector) == size).withColumn("points", F.transform(vector, entry))


def blocks(column: pa.Array, dims: int, most: int = 8192) -> Iterator[np.ndarray]:
    """The rows of an array column as matrices of at most ``most`` rows."""
    for start in range(0, len(column), most):
        yield column.slice(start, most).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def summed(points: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``part(rows)`` over all rows; each task sends one partial sum per position."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in blocks(batch.column(0), dims):
                total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "part"])

    exact = "decimal(38,0)" if kind == "bigint" else kind
    parts = points.select("points").mapInArrow(partial, f"i bigint, part {kind}")
    return [row["total"] for row in parts.groupBy("i").agg(F.sum(F.col("part").cast(exact)).alias("total")).orderBy("i").collect()]


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` rows of whole numbers, kept as a whole part and an exact rest."""

    n: int
    sums: tuple[int, ...]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean; the whole part is subtracted before anything is rounded."""
        whole, rest = self._parts()
        return (rows - whole) - rest / self.n

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row the exact sum of (n * x - sum)² over its entries."""
        whole, rest = self._parts()
        near = rows - whole
        largest = self.n * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if largest * largest * rows.shape[1] < 2**63 else object
        away = near.astype(kind) * self.n - rest.astype(kind)
        return [int(total) for total in (away * away).sum(axis=1)]

    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        parts = np.array([divmod(total, self.n) for total in self.sums], np.int64).reshape(-1, 2)
        return parts[:, 0], parts[:, 1]


def orthogonal(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its parts along the columns of ``others``."""
    for _ in range(2):
        v = v - others @ (others.T @ v)
    return v


def bidiagonalised(points: DataFrame, centre: Centre, steps: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Directions V and the bidiagonal B with XV = UB for the centred rows over sqrt(n); and their total variance."""
    dims, random = len(centre.sums), np.random.default_rng(5)

    def fresh(known: np.ndarray) -> np.ndarray:
        v = orthogonal(random.standard_normal(dims), known)
        return v / np.linalg.norm(v)

    def products(towards: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """For u = X ``towards``: Xᵀu, u's products with the earlier ones and itself, and the total variance."""

        def part(rows: np.ndarray) -> np.ndarray:
            x = centre.centred(rows)
            u = x @ towards
            return np.concatenate([x.T @ u, (x @ earlier).T @ u, [u @ u, np.vdot(x, x)]]) / centre.n

        return np.array(summed(points, dims, part, "double"))

    right = np.zeros((dims, 0))  # V
    left = np.zeros((dims, 0))  # U = X left
    back = np.zeros((dims, 0))  # XᵀU
    square = np.zeros((steps, steps))
    v, beta, total = fresh(right), 0.0, 0.0
    for k in range(steps):
        right = np.column_stack([right, v])
        towards = v - beta * left[:, -1] if k else v
        got = products(towards, left)
        total = got[-1]
        along = got[dims:-2]
        alpha = np.sqrt(max(got[-2] - along @ along, 0.0))
        if k:
            square[k - 1, k] = beta
        if alpha <= LEAST_DEVIATION * np.sqrt(total):
            alpha, u, xu = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            u, xu = (towards - left @ along) / alpha, (got[:dims] - back @ along) / alpha
        square[k, k] = alpha
        left, back = np.column_stack([left, u]), np.column_stack([back, xu])
        if k + 1 < steps:
            rest = orthogonal(xu - alpha * v, right)
            beta = float(np.linalg.norm(rest))
            if beta <= LEAST_DEVIATION * np.sqrt(total):  # all that v leads to is found: go on from anywhere else
                beta, v = 0.0, fresh(right)
            else:
                v = rest / beta
    return right, square, total


def whiten(vectors: DataFrame, components: int = 8, steps: int | None = None, vector_col: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``vectors`` with one row for each vector and component.

    Entries first become whole numbers x = floor(``scale`` * entry) + ``shift``, so
    that sums are exact. New columns: ``component``, from 1 by falling variance;
    ``n``, the number of vectors; ``deviation``, the exact sum of (n * x - sum of
    all x)² over the entries; ``whitened``, the centred vector along the component
    in standard deviations; ``explained``, the component's share of all variance;
    and ``identity_error``, by how much the covariance of ``whitened`` misses the
    identity at most.

    ``steps`` is the number of passes, by default one for each dimension. That finds
    every component, equal variances included; long vectors need fewer.

    Vectors that are null, hold null or non-finite entries, or have another length
    than most take no part and give no row. Repeated rows all count. Directions
    without variance are no components: fewer or equal vectors give fewer rows, and
    an empty table or a single vector none. Entries beyond ±2^40 / ``scale`` count as
    that. Columns with the names of the new ones are replaced; all others stay.
    """
    added = ("points", "component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = [c for c in vectors.columns if c.lower() not in added or c == vector_col]
    rows = whole_numbers(vectors.select(*[f"`{c}`" for c in kept]), vector_col, scale, shift)
    rows = stored(rows, "whole-vectors")
    first = rows.select(F.size("points").alias("size")).first()
    dims = first["size"] if first else 1
    sums = summed(rows, dims, lambda x: np.append(x.sum(axis=0), len(x)), "bigint") or [0, 1]
    centre = Centre(int(sums[-1]), tuple(int(s) for s in sums[:-1]))

    right, square, total = bidiagonalised(rows, centre, min(steps or dims, dims)) if first else (np.zeros((1, 1)), np.zeros((1, 1)), 0.0)
    _, deviations, turned = np.linalg.svd(square)
    found = int((deviations > LEAST_DEVIATION * max(np.sqrt(total), 1e-300)).sum())
    found = min(found, components)
    axes = (right @ turned.T)[:, :found] / deviations[:found]

    products = summed(rows, dims, lambda x: ((w := centre.centred(x) @ axes).T @ w).ravel() / centre.n, "double") if found else []
    error = float(np.abs(np.array(products).reshape(found, found) - np.eye(found)).max(initial=0.0))
    explained = [float(d * d / total) for d in deviations[:found]]

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def projected(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            away, along = [], []
            for x in blocks(column, dims):
                away += map(Decimal, centre.deviations(x))
                along += (centre.centred(x) @ axes).tolist()
            kinds = pa.array(away, pa.decimal128(38, 0)), pa.array(along, pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays(kinds, names=["deviation", "whitened"])

    plain = [f"`{c}`" for c in kept if c.lower() not in added]
    each = rows.select(*plain, projected("points").alias("__found"))
    each = each.select(*plain, "__found.deviation", F.posexplode("__found.whitened").alias("component", "whitened"))
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return each.select(
        *plain,
        (F.col("component") + 1).alias("component"),
        F.lit(centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
