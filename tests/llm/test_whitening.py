"""Components equal those of numpy's solver, and whitened vectors have unit covariance."""

import numpy as np
import pytest

from sftforge.llm.whitening import fit_whitening, leading_components, whiten, whole_steps


@pytest.mark.parametrize("kind", ["random", "clusters", "identity", "rank one", "zero", "small", "diagonal"])
def test_leading_components(kind):
    draw = np.random.default_rng(7)
    turn = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    a = {
        "random": turn @ np.diag(np.linspace(1, 900, 40)) @ turn.T,
        "clusters": turn @ np.diag([*[5.0] * 38, 90.0, 90.0 + 1e-9]) @ turn.T,
        "identity": np.eye(6),
        "rank one": np.outer(turn[0], turn[0]),
        "zero": np.zeros((3, 3)),
        "small": np.array([[2.0]]),
        "diagonal": np.diag(np.arange(9.0)),
    }[kind]
    values, vectors = leading_components(a, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(a)[::-1][:4], abs=1e-11 * max(1, np.abs(a).max()))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(a @ vectors - vectors * values).max() <= 1e-12 * max(1, np.abs(a).max()) * len(a)


def rows_of(draw, n, d=9):
    return (draw.standard_normal((n, d)) * np.arange(1, d + 1) + 3).astype(np.float32)


def test_whitened_vectors(spark):
    x = rows_of(np.random.default_rng(1), 700)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[5].tolist()) for i in range(300)]
    bad = [(2000, None), (2001, [None] * 9), (2002, [float("nan")] * 9), (2003, [1.0] * 8 + [float("inf")])]
    steps = whole_steps(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(5))
    model = fit_whitening(steps)
    got = {r.vec_id: r for r in whiten(steps, model).collect()}
    assert sorted(got) == [i for i, _ in rows]
    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    assert model.n == 700 and model.sums.tolist() == whole.sum(0).tolist() and model.identity_error < 1e-9
    z = np.array([got[i].whitened for i in range(700)])
    assert np.abs(np.cov(z.T, bias=True) - np.eye(4)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(whole.T.astype(float), bias=True))[::-1]
    assert model.explained == pytest.approx(values[:4] / values.sum())
    for i in (0, 5, 1299):
        exact = sum((700 * int(v) - int(s)) ** 2 for v, s in zip(whole[i if i < 700 else 5], model.sums))
        assert got[i].deviation == exact


def test_odd_tables(spark):
    """Equal vectors have no variance, and no vector at all gives no row."""
    same = whole_steps(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    model = fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [None, None])] * 2 and model.identity_error == 0
    assert whiten(same.limit(0), fit_whitening(same.limit(0))).count() == 0
    large = whole_steps(spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0])], "vec_id long, embedding array<double>"))
    assert [r.deviation for r in whiten(large, fit_whitening(large)).collect()] == [None, None]
    with pytest.raises(ValueError, match="1 to 2 dimensions"):
        fit_whitening(whole_steps(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")))
