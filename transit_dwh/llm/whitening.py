"""Whitened vectors: projections on the main directions of a table, each with a deviation of one.

The directions are singular vectors of the centred table X, found by
Golub-Kahan-Lanczos bidiagonalisation: products X v and X'u alternate, each step
adding one row and column to a small bidiagonal matrix whose own singular value
decomposition gives the directions and deviations. Tasks do both products of a
step while they read their rows, so a step reads the table once and returns one
number per dimension. The long vectors u are never stored: each is X w for a short
w, which is enough to keep them orthogonal to all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.llm.near_vectors import usual_length
from transit_dwh.llm.store import stored

COMPONENTS = 8
# A direction is done when its residual is this small against the largest deviation.
TOLERANCE = 1e-15
# Directions with less than this share of the largest deviation hold rounding errors only.
LEAST_DEVIATION = 1e-7


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def table_sums(table: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of measure(rows) over all batches of a table of vectors, added up per task and then per place."""
    sql = "long" if kind is int else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):  # 0 in a task without rows
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kind))], ["place", "value"])

    sums = table.mapInArrow(add, f"place long, value {sql}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))], kind)


def singular_directions(
    product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors, as columns.

    product(t) returns X'(X t); one call is one pass over the table.
    """
    rng = np.random.default_rng(11)
    v, short, images = (np.zeros((length, 0)) for _ in range(3))  # v_j; w_j with u_j = X w_j; X'u_j
    alphas, betas = [], []

    def fresh(vector: np.ndarray) -> tuple[np.ndarray, float]:
        """What is left of a vector beside the v so far, and its length."""
        for _ in range(2):
            vector = vector - v @ (v.T @ vector)
        return vector, float(np.linalg.norm(vector))

    following, size = fresh(rng.standard_normal(length))
    beta = 0.0
    while True:
        v = np.column_stack([v, following / size])
        # alpha u = X v - beta u_before, then without what earlier u share with it.
        t = v[:, -1] - (beta * short[:, -1] if betas else 0)
        image = product(t)
        for _ in range(2):
            part = short.T @ image
            t, image = t - short @ part, image - images @ part
        alpha = float(np.sqrt(max(0.0, t @ image)))
        if alpha <= 1e-12 * max(alphas, default=alpha):
            alpha, t, image = 0.0, t * 0, image * 0
        alphas.append(alpha)
        short = np.column_stack([short, t / (alpha or 1)])
        images = np.column_stack([images, image / (alpha or 1)])
        following, beta = fresh(images[:, -1] - alpha * v[:, -1])
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        found = min(wanted, len(values))
        if len(alphas) == length or (found == wanted and beta * np.abs(left[-1, :found]).max() <= TOLERANCE * values[0]):
            return values[:found], v @ right[:found].T
        size = beta
        if beta <= 1e-13 * max(alphas):
            # All that the start vector reaches is found: go on from another one.
            following, size = fresh(rng.standard_normal(length))
            beta = 0.0
        betas.append(beta)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project (vec_id, vector) on the main directions of all its vectors.

    Vectors hold whole numbers, such as fixed-point values, so that sums are exact
    in any order. Vectors that are NULL, hold a NULL or have another length than
    most are dropped; repeated rows count as often as they occur. One row for each
    vector and component (numbered from 1 by falling variance; fewer if the
    vectors vary in fewer directions, and no row if they are all alike):

    * n: vectors; deviation: squared distance from the mean, times n squared,
      exact; NULL if it doesn't fit in a long
    * whitened: the centred vector along the component, over its deviation
    * explained: the component's share of all variance
    * identity_error: largest difference between the covariance of `whitened` and
      the identity matrix, measured over all rows
    """
    length = usual_length(vectors, "vector")
    sound = (F.size("vector") == length) & ~F.exists("vector", lambda x: x.isNull())
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = stored(vectors.where(sound).select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "whole-vectors")
    table = rows.select("vector")
    sums = table_sums(table, lambda x: np.append(x.sum(0), len(x)), int)
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    spread = float(table_sums(table, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    if not spread:
        return vectors.sparkSession.createDataFrame([], schema)

    def product(t: np.ndarray) -> np.ndarray:
        return table_sums(table, lambda x: (x - mean).T @ ((x - mean) @ t))

    values, directions = singular_directions(product, length, min(components, length))
    real = values > LEAST_DEVIATION * values[0]
    values, directions = values[real], directions[:, real]
    scaled = directions * (np.sqrt(n) / values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(1))
                apart = n * x - sums
                fits = (apart.astype(float) ** 2).sum(1) < 9.2e18
                flat = ((x - mean) @ scaled).ravel()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array((apart**2).sum(1), mask=~fits),
                    pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), flat),
                ], ["vec_id", "deviation", "along"])

    found = stored(rows.mapInArrow(project, "vec_id long, deviation long, along array<double>"), "whitened")
    moments = table_sums(found.select("along"), lambda z: np.concatenate([z.sum(0), (z.T @ z).ravel()])) / n
    centre, square = moments[: len(values)], moments[len(values) :].reshape(len(values), -1)
    error = float(np.abs(square - np.outer(centre, centre) - np.eye(len(values))).max())
    share = F.array(*[F.lit(float(s)) for s in values**2 / spread])
    return found.select("vec_id", "deviation", F.posexplode("along").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
