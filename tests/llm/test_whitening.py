import numpy as np
import pytest

from matchlake.llm.whitening import leading_components, whiten

VECTORS = "vec_id long, embedding array<double>, x string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else float(c) for c in v], "x", "n") for i, v in enumerate(vectors)], VECTORS)


def expected(vectors, count):
    """Sorted eigenpairs of the full covariance, and the exact deviations."""
    x = np.floor(64 * np.asarray(vectors)).astype(object) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    centred = ((n * x - sums) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return deviation, centred, values[::-1][:count], directions[:, ::-1][:, :count]


@pytest.mark.parametrize("length,count", [(90, 8), (5, 32)])
def test_equals_full_decomposition(spark, length, count):
    rng = np.random.default_rng(length)
    vectors = rng.standard_normal((700, length)) * np.linspace(1, 3, length) + rng.standard_normal(length)
    rows = whiten(table(spark, vectors.tolist()), count).orderBy("component", "vec_id").collect()
    deviation, centred, values, directions = expected(vectors, count)
    assert len(rows) == 700 * len(values)
    for i, value in enumerate(values):
        column = rows[i * 700 : (i + 1) * 700]
        want = centred @ directions[:, i] / np.sqrt(value)
        got = np.array([r.whitened for r in column])
        assert np.abs(got - want * np.sign(got @ want)).max() < 1e-8
        assert [r.deviation for r in column] == deviation.tolist()
        assert abs(column[0].explained - value / np.square(centred).sum() * 700) < 1e-10
    assert {r.n for r in rows} == {700} and max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("spectrum", [np.r_[np.full(40, 5.0), np.ones(60)], np.ones(100), np.r_[1e9, np.linspace(2, 1, 99)], np.r_[np.ones(5), np.zeros(95)]])
def test_hard_spectra_converge(spectrum):
    """Repeated, very unequal and missing eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((100, 100)))[0]
    covariance = turn * spectrum @ turn.T
    passes = []
    values, q = leading_components(lambda m: (passes.append(1), covariance @ m)[1], 100, 20)
    assert np.allclose(values, np.sort(spectrum)[::-1][:20], rtol=1e-10, atol=1e-13 * spectrum.max())
    assert np.linalg.norm(covariance @ q - q * values, axis=0).max() < 1e-11 * spectrum.max()
    assert np.abs(q.T @ q - np.eye(20)).max() < 1e-12 and len(passes) < 150


def test_odd_rows(spark):
    good = [[0.5, 1.0], [0.25, -1.0], [0.0, 3.0], [0.0, 3.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 0.0], [1.0, 2.0, 3.0], [2.0, 1.0, 0.0]]
    rows = whiten(table(spark, good + odd)).collect()
    # Vectors of another length are a space of their own; two points span one component.
    assert sorted((r.vec_id, r.component, r.n) for r in rows) == [(i, c, 4) for i in range(4) for c in (1, 2)] + [(10, 1, 2), (11, 1, 2)]
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [])).count() == 0 and whiten(table(spark, [None])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
