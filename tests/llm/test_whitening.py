import numpy as np
import pytest

from quantfit.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<float>, n long, x string"


def plain(vectors, k, weights=None):
    """Projections on the widest components by NumPy, and each one's share of the variance."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float))
    w = np.ones(len(x)) if weights is None else np.array(weights, float)
    off = x - w @ x / w.sum()
    covariance = (off * w[:, None]).T @ off / w.sum()
    e, u = np.linalg.eigh(covariance)
    return off @ u[:, ::-1][:, :k] / np.sqrt(e[::-1][:k]), e[::-1][:k] / np.trace(covariance)


def table(rows, ids, k):
    found = {(r["vec_id"], r["component"]): r for r in rows}
    return np.array([[found[i, c]["whitened"] for c in range(1, k + 1)] for i in ids])


def same_up_to_sign(a, b):
    return all(min(np.abs(a[:, c] - b[:, c]).max(), np.abs(a[:, c] + b[:, c]).max()) < 1e-9 for c in range(a.shape[1]))


@pytest.fixture()
def vectors():
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(200, 6)) * [5, 3, 2, 1, .5, .1] + 40).astype(np.float32).tolist()
    return base + [base[3]] * 150  # one vector holds nearly half of the rows


def test_whitening_equals_numpy(spark, vectors):
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in [*enumerate(vectors), *odd]], VECTORS)
    rows = whitening.whiten(df, 4).collect()
    want, explained = plain(vectors, 4)
    assert len(rows) == 4 * len(vectors)
    assert same_up_to_sign(table(rows, range(len(vectors)), 4), want)
    assert {r["n"] for r in rows} == {len(vectors)} and max(r["identity_error"] for r in rows) < 1e-9
    assert sorted({r["explained"] for r in rows}, reverse=True) == pytest.approx(explained.tolist())
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == dict(enumerate(deviation))


def test_each_distinct_vector_can_weigh_the_same(spark, vectors):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], VECTORS)
    rows = whitening.whiten(df, 3, count_copies=False).collect()
    want, _ = plain(vectors[:200], 3)
    assert same_up_to_sign(table(rows, range(200), 3), want)
    assert len(rows) == 3 * len(vectors) and {r["n"] for r in rows} == {200}


def test_lengths_are_whitened_apart_and_flat_directions_left_out(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [3.0, 1.0]), (None, [4.0, 1.0]), (5, [2.0]), (6, [2.0]), (7, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], VECTORS)
    found = whitening.whiten(df).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in found) == [(0, 1, 4), (1, 1, 4), (2, 1, 4), (2, 1, 4)]
    assert sorted(abs(r["whitened"]) for r in found) == pytest.approx(sorted(abs(v - 2) / 2.5**0.5 for v in (0, 1, 3, 4)))
    assert whitening.whiten(df.limit(0)).count() == 0


def test_squares_are_exact_beyond_64_bits():
    off = np.array([[2**40 + 1, 3], [5, 0]])
    assert [int(v) for v in whitening.squares(off).to_pylist()] == [(2**40 + 1) ** 2 + 9, 25]


def test_whitened_vectors_over_whole_table(spark, data_root):
    rows = jobs.whitened_vectors(spark, f"{data_root}/sf0.001").collect()
    held = [(r[0], r[1]) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, _ = plain([v for _, v in held], 8)
    assert same_up_to_sign(table(rows, [i for i, _ in held], 8), want)
