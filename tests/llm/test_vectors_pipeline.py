import numpy as np

import corpus_pipeline
from tertulia.llm import voronoi


def test_search_equals_all_products(spark, data_root):
    made_up = [(1_000_000, None), (1_000_001, [float("nan")] * 3), (1_000_002, [None, 1.0]), (1_000_003, [0.5, 0.5]), (None, [1.0])]
    own = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select("vec_id", "embedding")
    copies = own.where("vec_id < 40").selectExpr("vec_id + 2000000 as vec_id", "embedding")
    rows = own.unionByName(copies).unionByName(spark.createDataFrame(made_up, own.schema))
    vectors = voronoi.integer_vectors(rows)
    found = {}
    for r in voronoi.top_products(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    packed = {r.vec_id: np.frombuffer(r.vector, "<i8") for r in vectors.collect()}
    assert 1_000_003 in packed and len(packed) == own.count() + 41
    for q in (i for i in packed if i % 100 == 0):
        dot = lambda v: int(packed[q][: len(v)] @ v[: len(packed[q])])
        best = sorted((-dot(v), i) for i, v in packed.items() if i != q)[:10]
        assert sorted(found[q]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert voronoi.top_products(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_stages_filter_documents_and_pack_the_rest(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, f"{data_root}/sf0.01")
        assert kept.columns == docs.columns
        assert 0.6 * left.count() < kept.count() <= left.count()
        left = kept
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}
