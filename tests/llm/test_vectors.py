"""Whitening and near-duplicate vectors against plain numpy."""

import math

import numpy as np
import pytest

from snowcart.llm import vector_groups, whitening

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0, 0.0, 0.0], 1), (902, [1.0, None, 0.0], 1), (903, [float("nan"), 1.0, 0.0], 1),
       (904, [float("inf"), 1.0, 0.0], 1), (905, [1.0, 2.0, 3.0], None), (906, [], 1)]


def near_vectors(seed=3, groups=12, size=9):
    """Vectors around some centres, at distances about the threshold."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, 3))
    points = centres[:, None, :] + 0.12 * draw.normal(size=(groups, size, 3))
    return [(int(i * 7 % 1009), [float(np.float32(v)) for v in p], int(i % 2)) for i, p in enumerate(points.reshape(-1, 3))]


def all_pairs(rows, cosine=0.98):
    """{id: (links, smallest linked id)} from every pair."""
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    group, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)
    for i, (a, v, k) in enumerate(rows):
        for b, w, m in rows[:i]:
            if k is not None and k == m and usable(v) and usable(w) and np.dot(v, w) >= cosine * np.linalg.norm(v) * np.linalg.norm(w):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i]) for i in links}


@pytest.mark.parametrize("block", [4, 2048])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_groups, "BLOCK_VECTORS", block)
    rows = near_vectors()
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(5)] + ODD
    df = spark.createDataFrame([(*r, 1) for r in rows], VECTORS + ", key int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.similar_vectors(df, "vec_id").collect()}
    assert got == all_pairs(rows)


def test_a_chain_is_one_group(spark):
    turn = math.acos(0.98) * 0.99
    rows = [(i, [math.cos(i * turn), math.sin(i * turn)], 0) for i in range(25)]
    got = vector_groups.similar_vectors(spark.createDataFrame(rows, VECTORS), "vec_id").collect()
    assert {r.component_id for r in got} == {0}
    assert sorted(r.n_links for r in got) == [1, 1] + [2] * 23


def test_buckets_do_not_depend_on_the_batch():
    x = np.random.default_rng(1).normal(size=(500, 48)).astype(np.float32).astype(float)
    hashing = vector_groups.Hashing.for_vectors(10_000, 0.98)
    alone = np.concatenate([hashing.buckets(x[i:i + 1]) for i in range(len(x))])
    assert (hashing.buckets(x) == alone).all()
    assert (hashing.buckets(np.pad(x, ((0, 0), (0, 5)))) == alone).all()


def test_no_vectors(spark):
    assert vector_groups.similar_vectors(spark.createDataFrame([], VECTORS), "vec_id").collect() == []
    assert whitening.whiten(spark.createDataFrame([], VECTORS), "vec_id").collect() == []
    assert whitening.whiten(spark.createDataFrame(ODD[:1], VECTORS), "vec_id").collect() == []


def test_eigenvectors_of_clustered_values():
    values = np.array([9, 9, 9, 4, 4 - 1e-13, 4 - 1e-7, 1, 1e-9])
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(8, 8)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, x = whitening.eigenvectors(matrix)
    assert np.abs(got - values).max() < 1e-13
    assert np.abs(x.T @ x - np.eye(8)).max() < 1e-14
    assert np.abs(matrix @ x - x * got).max() < 1e-13


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    data = (draw.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).astype(np.float32)
    rows = [(i, [float(v) for v in x], 0) for i, x in enumerate(data)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(40)] + ODD[:1] + ODD[2:5]  # copies don't count in the fit
    df = spark.createDataFrame([(*r, 0.5) for r in rows], VECTORS + ", grid double")
    grid = np.floor(256 * data.astype(float))
    fitted = np.unique(grid, axis=0)
    value, direction = np.linalg.eigh(np.cov(fitted.T, bias=True))
    value, direction = value[::-1], direction[:, ::-1]
    got = {(r.vec_id, r.component): r for r in whitening.whiten(df, "vec_id").collect()}
    assert len(got) == 340 * 4
    n, sums = len(fitted), fitted.sum(axis=0)
    for k in range(4):
        want = (grid - fitted.mean(axis=0)) @ direction[:, k] / np.sqrt(value[k])
        have = np.array([got[i, k + 1].whitened for i in range(300)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert math.isclose(got[0, k + 1].explained, value[k] / value.sum(), rel_tol=1e-12)
    assert all(got[i, 1].deviation == int(((n * grid[i] - sums) ** 2).sum()) and got[i, 1].n == n for i in range(300))
    assert got[0, 1].identity_error < 1e-12
    assert got[1003, 2].whitened == got[3, 2].whitened


def test_whitening_without_variance_and_with_extreme_values(spark):
    same = whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)], VECTORS), "vec_id").collect()
    assert len(same) == 6 and {(r.whitened, r.n, r.deviation) for r in same} == {(0.0, 1, 0)}
    wide = spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38], 0), (3, [0.5, 1.0], 0)], VECTORS)
    got = whitening.whiten(wide, "vec_id").collect()
    assert len(got) == 6 and all(math.isfinite(r.whitened) for r in got)
