import numpy as np
import pytest

from tertulia.llm import whitening


@pytest.fixture(scope="module")
def vectors(spark, data_root):
    """Given vectors, copies of one of them, and made-up odd ones."""
    own = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select("vec_id", "embedding")
    odd = [(900_001, None), (900_002, [float("nan")] * 64), (900_003, [None, 1.0]), (900_004, [0.5, 0.5]), (900_005, []), (None, [1.0] * 64),
           (900_006, [float("inf")])]
    copies = spark.range(910_000, 910_200).selectExpr("id AS vec_id").crossJoin(own.where("vec_id = 7").select("embedding"))
    return own.unionByName(spark.createDataFrame(odd, own.schema)).unionByName(copies).selectExpr("*", "1 AS n", "'x' AS vector")


def test_equals_a_direct_decomposition(vectors):
    rows = [r for r in vectors.collect() if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in [*r.embedding, *[0.0] * (64 - len(r.embedding))]] for r in rows])
    away = x * len(x) - x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov((away / len(x)).T, bias=True))
    order = np.argsort(-values)[:8]
    expected = away / len(x) @ basis[:, order] / np.sqrt(values[order])
    place = {r.vec_id: i for i, r in enumerate(rows)}
    found = whitening.whitened(vectors).collect()
    assert len(found) == 8 * len(rows)
    signs = {}
    for r in sorted(found, key=lambda r: -abs(r.whitened)):
        i, c = place[r.vec_id], r.component - 1
        sign = signs.setdefault(c, np.sign(r.whitened * expected[i, c]))
        assert r.whitened == pytest.approx(sign * expected[i, c], abs=1e-8)
        assert int(r.deviation) == int((away[i].astype(object) ** 2).sum()) and r.n == len(rows)
        assert r.explained == pytest.approx(values[order[c]] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [0.5, 0.1]), (2, [0.5, 0.1])], "vec_id long, embedding array<float>")
    assert whitening.whitened(one).isEmpty() and whitening.whitened(one.limit(0)).isEmpty()
    line = spark.createDataFrame([(i, [0.1 * i, 0.5, 0.2 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whitened(line).collect()} <= {1, 2}


@pytest.mark.parametrize("copies, constant", [(1, 0), (20, 3), (1, 7)])
def test_updates_keep_the_scatter(copies, constant):
    rng = np.random.default_rng(copies + constant)
    x = np.floor(rng.normal(0, 100, (60, 8)))
    x[:, :constant] = 5
    parts = whitening.Spectrum(8), whitening.Spectrum(8)
    for i, row in enumerate(x):
        parts[i % 2].add(row, copies)
    parts[0].merge(parts[1])
    whole, scatter = parts[0], copies * len(x) * np.cov(x.T, bias=True)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(8), atol=1e-12) and np.allclose(whole.mean, x.mean(axis=0))
