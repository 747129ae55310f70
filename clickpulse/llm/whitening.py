"""Whitened embeddings: projections on the main components, scaled to unit variance.

Tasks reduce their centred vectors to triangles by QR decomposition, and the
triangles to one, which has the singular values and directions of all vectors.
Householder reflections make it bidiagonal, the differential quotient-difference
algorithm with shifts finds its singular values, and twisted factorisations
their directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import fresh, read_corpus

COMPONENTS = 8
# Entries become whole numbers, so that sums and deviations are exact.
SCALE, OFFSET = 1024, 100_000
# Triangles that one task reduces to one.
TRIANGLES = 64
EPS = np.finfo(float).eps
# Squared singular values that are closer than this in proportion get their directions one by one.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V): V is orthogonal, and the bidiagonal matrix is U' * matrix * V for an orthogonal U."""
    work, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection sends x to its first axis."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        if i < size - 2:
            v = reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the new q and e, and the differences on the way, negative where the shift was too large."""
    d, new_q, new_e, ds = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        ds.append(d)
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 1.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, ds + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    blocks, found = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)], []
    while blocks:
        q, e, base = blocks.pop()
        while True:
            cut = next((i for i in reversed(range(len(e))) 
                        if e[i] <= EPS ** 2 * (base + min(q[i], q[i + 1])) or e[i] < 1e-300), None)
            if cut is not None:
                blocks += [(q[:cut + 1], e[:cut], base), (q[cut + 1:], e[cut + 1:], base)]
                break
            if not e:
                found.append(base + q[0])
                break
            # The inverses of an unshifted step's differences add up to the trace of the inverse,
            # so this shift never exceeds the smallest value.
            differences = _qd_step(q, e, 0.0)[2]
            shift = 0.0 if min(differences) <= 0 else (1 - 4 * EPS * len(q)) / sum(1 / d for d in differences)
            q_next, e_next, differences = _qd_step(q, e, shift)
            if min(differences) < 0:
                shift = 0.0
                q_next, e_next, _ = _qd_step(q, e, shift)
            q, e, base = q_next, e_next, base + shift
    return np.sort(np.maximum(found, 0))[::-1]


def direction(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix B for a squared singular value.

    B'B - value is factorised from above and from below. The two meet where
    what is left of the matrix is closest to nothing; the vector follows from there.
    """
    size, tiny = len(diagonal), EPS ** 2 * value
    d = np.maximum(diagonal ** 2, tiny)
    ratio = above / np.where(diagonal[:-1] < 0, -1, 1) / np.sqrt(d[:-1])
    low, high = np.zeros(size), np.zeros(size)
    from_above, from_below = np.full(size, -value), np.full(size, d[-1] - value)
    for i in range(size - 1):
        pivot = from_above[i] + d[i] or tiny
        low[i] = d[i] * ratio[i] / pivot
        from_above[i + 1] = low[i] * ratio[i] * from_above[i] - value
    for i in reversed(range(size - 1)):
        pivot = d[i] * ratio[i] ** 2 + from_below[i + 1] or tiny
        high[i] = d[i] * ratio[i] / pivot
        from_below[i] = from_below[i + 1] * d[i] / pivot - value
    at = int(np.argmin(np.abs(from_above + from_below + value)))
    vector = np.zeros(size)
    vector[at] = 1
    for i in range(at - 1, -1, -1):
        vector[i] = -low[i] * vector[i + 1]
    for i in range(at + 1, size):
        vector[i] = -high[i - 1] * vector[i - 1]
    return vector / np.linalg.norm(vector)


def components(triangle: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values, right singular vectors as columns) of a matrix, the largest first, without zeros."""
    scale = np.abs(triangle).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(triangle), 0))
    triangle = triangle / scale
    diagonal, above, right = bidiagonalise(triangle)
    values = squared_singular_values(diagonal, above)
    values = values[:most][values[:most] > (EPS * len(triangle)) ** 2 * values[0]]
    found = np.zeros((len(triangle), len(values)))
    for k, value in enumerate(values):
        before = found[:, :k]
        if k and values[k - 1] - value <= CLOSE * value:
            # Close values have nearly the same factors. Without the directions found so far, the next one stands out.
            diagonal, above, right = bidiagonalise(triangle - (triangle @ before) @ before.T)
        vector = right @ direction(diagonal, above, value)
        for _ in range(2):
            vector -= before @ (before.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return values * scale ** 2, found


def _whole(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float)).astype("i8") + OFFSET


def _added(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The sums over ``rows`` (n, sums): tasks have added up their own rows, so each gives one."""
    found = (rows.select("n", F.posexplode("sums").alias("place", "value")).groupBy("place")
             .agg(F.sum("n").alias("n"), F.sum("value").alias("value")).orderBy("place").collect())
    return (found[0]["n"] if found else 0), np.array([r["value"] for r in found])


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((0, len(sums)))
        for batch in batches:
            if len(batch):
                held = np.linalg.qr(np.concatenate([held, (n * _whole(batch["vector"]) - sums) / n]), mode="r")
        if len(held):
            yield pd.DataFrame({"triangle": [held.ravel()]})

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([t.reshape(-1, len(sums)) for t in parts["triangle"]])
        return pd.DataFrame({"part": parts["part"][:1] // TRIANGLES, "triangle": [np.linalg.qr(rows, mode="r").ravel()]})

    schema = "part long, triangle array<double>"
    triangles = vectors.mapInPandas(reduced, "triangle array<double>").select(
        F.spark_partition_id().cast("long").alias("part"), "triangle").checkpoint()
    while triangles.count() > 1:
        triangles = triangles.groupBy(F.floor(F.col("part") / TRIANGLES)).applyInPandas(merged, schema).checkpoint()
    top = np.array(triangles.first()["triangle"]).reshape(-1, len(sums))
    return np.concatenate([top, np.zeros((len(sums) - len(top), len(sums)))])


def whiten(rows: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """``rows`` with the whitened form of each vector, fitted on all of them.

    Left out are rows whose vector is null, has a null or non-finite entry, or
    has fewer entries than the longest. Each remaining entry c counts as
    floor(1024 * c) + 100000. New columns, in place of any with these names:

    - ``whitened``: the centred vector's projections on the main components, each over its standard deviation.
      There are at most ``most`` components, and none without variance.
    - ``explained``: the share of each component in the total variance
    - ``n``: the number of vectors
    - ``deviation``: the exact sum over all dimensions of (n * entry - sum of entries)^2; null beyond a long
    - ``identity_error``: how far the covariance of ``whitened`` over all rows is from the identity at most
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    clean = rows.where(F.col(vector).isNotNull() & finite)
    longest = clean.agg(F.max(F.size(vector))).first()[0] or 0
    clean = clean.where((F.size(vector) == longest) & (F.size(vector) > 0))
    vectors = clean.select(entries.alias("vector"))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"n": [len(batch)], "sums": [_whole(batch["vector"]).sum(axis=0)]})

    n, sums = _added(vectors.mapInPandas(totals, "n long, sums array<long>"))
    triangle = _triangle(vectors, n, sums) if n else np.zeros((0, 0))
    values, axes = components(triangle, most)
    scaled = axes / np.sqrt(values / max(n, 1))
    explained = (values / (triangle ** 2).sum()).tolist() if len(values) else []

    def projected(whole: np.ndarray) -> np.ndarray:
        return (n * whole - sums) / n @ scaled

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = projected(_whole(batch["vector"]))
                yield pd.DataFrame({"n": [len(batch)], "sums": [np.r_[found.sum(axis=0), (found.T @ found).ravel()]]})

    error = None
    if len(values):
        _, sums_of = _added(vectors.mapInPandas(moments, "n long, sums array<double>"))
        mean, squares = sums_of[:len(values)] / n, sums_of[len(values):].reshape(len(values), -1) / n
        error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(values))).max())

    @F.pandas_udf("whitened array<double>, deviation long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = _whole(batch) if len(batch) else np.zeros((0, len(sums)), "i8")
            apart = n * whole - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            exact = pd.Series((apart * apart).sum(axis=1), dtype="Int64").where(fits)
            yield pd.DataFrame({"whitened": list(projected(whole)), "deviation": exact})

    result = fresh(clean, "whitening")
    return clean.withColumn(result, of(entries)).withColumns({
        "whitened": F.col(result)["whitened"], "explained": F.lit(explained).cast("array<double>"),
        "n": F.lit(n).cast("long"), "deviation": F.col(result)["deviation"],
        "identity_error": F.lit(error).cast("double")}).drop(result)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each embedding and main component, with the whitened value."""
    rows = whiten(read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return rows.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
