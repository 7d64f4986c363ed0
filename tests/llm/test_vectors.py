"""Whitening and vector codes against plain numpy, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from chamberflow.llm import vector_codes, whitening

SCHEMA = "id long, v array<float>, x string, codes int, length int, label int"
ODD = [
    (9001, None, "a", 1, 1, None),
    (9002, [math.nan] + [0.0] * 7, "a", 1, 1, 1),
    (9003, [math.inf] + [0.0] * 7, "a", 1, 1, 1),
    (9004, [None] + [0.0] * 7, "a", 1, 1, 1),
    (9005, [1.0, 2.0], "a", 1, 1, 1),
    (9006, [], "a", 1, 1, 1),
]


@pytest.fixture(scope="module")
def points():
    """Vectors with very different spreads, half of them equal, and two nearly dependent components."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 8)) * [40, 20, 9, 5, 1, 1, 0.1, 1]
    points[:, 7] = points[:, 0] * 2
    points[350:] = points[350]
    return points.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i, p.tolist(), f"x{i}", i, -i, i % 3 or None) for i, p in enumerate(points)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_whitened_vectors_equal_an_eigendecomposition(table, points):
    whitened, fit = whitening.whiten_vectors(table, "v", components=5)
    x = np.floor(points.astype(float) * 256).astype(np.int64)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {r.row.id: r for r in whitened.collect()}
    assert fit.rows == n and fit.identity_error < 1e-9 and set(found) == set(range(700))
    assert np.allclose(fit.explained, values[::-1][:5] / values.sum())
    assert found[3].row.asDict() == {"id": 3, "x": "x3", "codes": 3, "length": -3, "label": None}
    for i in range(0, 700, 7):
        expected = (x[i] - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        assert np.allclose(np.abs(found[i].whitened), np.abs(expected), atol=1e-8)
        assert found[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_whitening_without_variation(spark, table):
    for rows, expected in (([], {}), (ODD, {9005: []}), ([(1, [2.0, 3.0]), (2, [2.0, 3.0])], {1: [], 2: []})):
        small = spark.createDataFrame([r[:2] for r in rows if r[1] != []], "id long, v array<float>")
        whitened, _ = whitening.whiten_vectors(small.where("id not in (9002, 9003, 9004)"), "v")
        assert {r.row.id: r.whitened for r in whitened.collect()} == expected
    # Fewer vectors than components vary in fewer directions.
    few = spark.createDataFrame([(1, [1.0, 0.0, 0.0, 5.0]), (2, [0.0, 1.0, 0.0, 5.0]), (3, [0.0, 0.0, 1.0, 5.0])], "id long, v array<float>")
    whitened, fit = whitening.whiten_vectors(few, "v")
    assert {len(r.whitened) for r in whitened.collect()} == {2} and fit.identity_error < 1e-9


def test_orchard_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(2)
    for spread in (2, 50, 5000):  # few different values make many ties and equal entries
        entries = rng.integers(-spread, spread, (200, 3))
        queries = rng.integers(-spread, spread, (3000, 3))
        distances = ((queries[:, None] - entries[None]) ** 2).sum(-1)
        best, distance = vector_codes.Codebook(entries).nearest(queries)
        assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_codes_equal_plain_k_means(table, points):
    encoded, books = vector_codes.compress_vectors(table, "v", "id")
    parts = np.floor(points.astype(float) * 1024).astype(np.int64).reshape(700, 4, 2)
    plain = parts[:256].transpose(1, 0, 2).copy()
    for step in range(5):
        distances = [((parts[:, i, None] - plain[i][None]) ** 2).sum(-1) for i in range(4)]
        codes = np.array([d.argmin(1) for d in distances])
        for i in range(4 if step < 4 else 0):
            for entry in set(codes[i]):
                own = parts[codes[i] == entry, i]
                plain[i, entry] = own.sum(0) // len(own)
    assert (books == plain).all()
    found = {r.row.id: r for r in vector_codes.decode_vectors(encoded, books).collect()}
    assert set(found) == set(range(700)) and found[5].row.codes == 5
    for i in range(700):
        assert found[i].codes == codes[:, i].tolist()
        assert found[i].error == sum(int(d[i].min()) for d in distances)
        assert found[i].decoded == (plain[range(4), codes[:, i]].ravel() / 1024).tolist()


def test_codes_of_few_vectors(spark, table):
    assert vector_codes.compress_vectors(table.limit(0), "v", "id")[0].count() == 0
    few = spark.createDataFrame([(2, [1.0] * 4), (1, [2.0] * 4), (None, [3.0] * 4)], "id long, v array<float>")
    encoded, books = vector_codes.compress_vectors(few, "v", "id")
    assert books[:, :, 0].tolist() == [[2048, 1024, 3072]] * 4
    assert {(r.row.id, r.error) for r in encoded.collect()} == {(1, 0), (2, 0), (None, 0)}


@pytest.mark.parametrize("most", [10, 1])
def test_group_sums(spark, monkeypatch, most):
    """One group holds most rows; few groups are broadcast, more are joined by salted keys."""
    monkeypatch.setattr(vector_codes, "MOST_BROADCAST_GROUPS", most)
    rows = [(None if i % 5 == 0 else 1 if i % 7 else 2, i) for i in range(500)]
    found = vector_codes.with_group_sum(spark.createDataFrame(rows, "k int, n long"), "k", "n", "total").collect()
    totals = {k: sum(n for own, n in rows if own == k) for k in (None, 1, 2)}
    assert sorted((r.n, r.total) for r in found) == [(n, totals[k]) for k, n in sorted(rows, key=lambda r: r[1])]
