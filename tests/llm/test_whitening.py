"""Whitening of made-up vectors, compared with numpy's eigenvectors."""

import numpy as np
import pytest

from tenantkit.llm import singular_values, whitening


@pytest.mark.parametrize("squares", [[9, 4, 1, 0.25], [5, 5, 5, 1], [5, 5 - 1e-11, 1e-9, 0], [0, 0, 0, 0], [3]])
def test_singular_vectors(squares):
    draw = np.random.default_rng(len(squares))
    turn = lambda: np.linalg.qr(draw.normal(size=(len(squares),) * 2))[0]
    matrix = turn() @ np.diag(np.sqrt(squares)) @ turn()
    found, vectors = singular_values.right_singular_vectors(matrix, 3)
    assert np.allclose(found, squares, rtol=1e-12, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * found[: vectors.shape[1]], atol=1e-13)


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(0, 60, 5), 10.0 ** -np.arange(1.0, 56, 5)
    found = np.sqrt(singular_values.singular_squares(diagonal, above))
    assert found.prod() == pytest.approx(diagonal.prod(), rel=1e-12)  # the determinant


@pytest.mark.parametrize("block_rows", [7, whitening.BLOCK_ROWS])
def test_matches_eigenvectors(spark, monkeypatch, block_rows):
    # Made-up vectors: correlated, with copies, a null, and a column that is also used inside.
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(200, 5)) @ draw.normal(size=(5, 5)) * 50).astype(int) + 10**6
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([x, x[:50], x[:1].repeat(100, axis=0)]))] + [(999, None, 1), (None, x[3].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, x array<long>, n int").repartition(20)
    model = whitening.fit_whitening(frame.where("x is not null"), 3)
    found = whitening.whiten(frame, model).collect()
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct) and model.identity_error < 1e-12
    assert len(found) == len(rows) - 1
    known = {k: v for k, v, _ in rows}
    for row in found:
        v = np.array(known[row.vec_id], object)
        assert row.deviation == ((len(distinct) * v - distinct.sum(axis=0)) ** 2).sum()
        expected = (np.array(v - distinct.mean(axis=0), float) @ axes / np.sqrt(values))[::-1][:3]
        assert np.allclose(np.abs([c.whitened for c in row.components]), np.abs(expected), atol=1e-9)
        assert np.allclose([c.explained for c in row.components], (values / values.sum())[::-1][:3])


def test_odd_vectors(spark):
    # Made-up vectors: none at all, a single one, few in many dimensions, and entries near the limit of 64 bits.
    none = spark.createDataFrame([], "vec_id long, x array<long>")
    assert whitening.whiten(none, whitening.fit_whitening(none, 3)).count() == 0
    one = spark.createDataFrame([(1, [5, 6])], none.schema)
    assert whitening.whiten(one, whitening.fit_whitening(one, 3)).first().components == []
    few = spark.createDataFrame([(1, [1 << 61, 0, 0]), (2, [0, 0, 0]), (3, [0, 8, 0])], none.schema)
    found = whitening.whiten(few, whitening.fit_whitening(few, 3)).collect()
    assert {(r.vec_id, r.deviation) for r in found} == {(1, None), (2, None), (3, None)}
    with pytest.raises(ValueError, match="from 2 to 3 entries"):
        whitening.fit_whitening(one.union(few), 3)
