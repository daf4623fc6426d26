import numpy as np
import pytest

from conftest import data_dir
from eventlens.llm.vector_search import max_score, nearest_embeddings, top_k


def expected(vectors, queries, k):
    rows = []
    for query_id, q in dict(queries).items():
        scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query_id]
        rows += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_pruning_loses_nothing():
    rng = np.random.default_rng(10)
    for spread in (1, 3, 40):
        vectors = rng.integers(-spread, spread + 1, (3000, 24)) * rng.integers(0, 3, 24)
        postings, limits = vectors.T.astype(float).copy(), np.stack([vectors.min(0), vectors.max(0)])
        for query in vectors[:20]:
            at, scores = max_score(query.astype(float), postings, limits, 7)
            every = vectors @ query
            assert sorted(at) == np.flatnonzero(every >= np.sort(every)[-7]).tolist() and (every[at] == scores).all()


def test_shards_blocks_and_odd_rows(spark):
    rng = np.random.default_rng(11)
    rows = [(int(i), rng.integers(-9, 9, 6).tolist()) for i in rng.permutation(300)]
    rows += [(1000 + i, [5, 5, 5, 5, 5, 5]) for i in range(40)] + [(2000, []), (2001, [7])]
    table = spark.createDataFrame(rows + [(None, [1]), (3000, None)], "id long, vector array<long>").selectExpr("*", "1 AS shard")
    for k, shard, block in ((5, 50, 30), (900, 100, 1000)):
        found = top_k(table, table.where("id % 3 = 0 OR id >= 1000"), k, shard, block)
        assert sorted(map(tuple, found.collect())) == expected(rows, [r for r in rows if r[0] % 3 == 0 or r[0] >= 1000], k)
    assert top_k(table.limit(0), table, 3).count() == top_k(table, table.limit(0), 3).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_embeddings(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 64).astype(int).tolist()) for r in rows if r.vec_id is not None and whole(r.embedding)]
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir(scale)).collect())) == expected(rows, [r for r in rows if r[0] % 20 == 0], 20)
