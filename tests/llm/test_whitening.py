"""Whitened embeddings against numpy's eigenvectors of the whole covariance."""

import math

import numpy as np
import pytest

from clickpulse.llm.whitening import components, whiten, whitened_embeddings

RANDOM = np.random.default_rng(11)


def turned(values):
    """A square matrix with these singular values and random directions."""
    left, right = (np.linalg.qr(RANDOM.normal(size=(len(values), len(values))))[0] for _ in "lr")
    return left * np.array(values) @ right


@pytest.mark.parametrize("matrix", [
    turned(range(1, 41)), turned([5] * 6 + [1] * 30), turned([5 + k * 1e-7 for k in range(6)] + [1] * 20),
    turned([3, 2, 1e-4, 1e-8] + [0] * 6), np.diag([4.0, 0, 4, 1]), np.array([[2.0]]), np.triu(np.ones((12, 12)))])
def test_components_solve_the_eigenproblem(matrix):
    values, vectors = components(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)[:len(values)] ** 2
    assert np.allclose(values, expected, rtol=1e-13, atol=1e-14 * expected[0])
    assert len(values) == min(8, np.linalg.matrix_rank(matrix))
    assert np.abs(matrix.T @ matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_whitened_rows(spark, tmp_path):
    vectors = (RANDOM.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype("f4").tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "null"), (901, [None] + vectors[0][1:], "null entry"), (902, [math.nan] * 12, "nan"),
             (903, [math.inf] * 12, "inf"), (904, vectors[0][:5], "short"), (905, [], "empty"), (906, vectors[0], "copy")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    data.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    whole = np.floor(1024 * np.array(vectors + vectors[:1])).astype("i8") + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == n * 8 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    expected = (whole - sums / n) @ axes[:, :8] / np.sqrt(values[:8])
    at = {i: i for i in range(300)} | {906: 300}
    for component, part in found.groupby("component"):
        order = part["vec_id"].map(at).to_numpy()
        exact = expected[order, component - 1]
        sign = np.sign(exact[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * exact, atol=1e-9)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())
        assert part["deviation"].tolist() == ((n * whole - sums) ** 2).sum(axis=1)[order].tolist()


def test_few_equal_or_no_vectors(spark):
    data = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whiten(data).collect()] == [[], []]
    assert whiten(data.where("vec_id > 5")).collect() == []
    two = whiten(data.union(spark.createDataFrame([(3, [4.0, 9.0])], data.schema))).collect()
    assert [len(r.whitened) for r in two] == [1, 1, 1] and two[0].explained == [1.0]
