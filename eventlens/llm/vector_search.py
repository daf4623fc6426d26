"""The best-scoring vectors for each query vector, exactly, by MaxScore."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def max_score(query: np.ndarray, postings: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, score) of at least the `k` vectors with the highest inner products, ties included.

    `postings` has a row of values for each term (dimension), and `limits` its least and
    greatest value. A term can add no more to a score than its bound. Terms whose bounds
    together stay below the k-th score so far are non-essential: they can't lift a vector
    into the result on their own. The essential ones are added up for all vectors; the
    others, largest bound first, only for vectors that could still get there.
    """
    bounds = np.maximum((limits * query).max(0), 0)
    order = np.argsort(-bounds)
    rest = np.append(bounds[order][::-1].cumsum()[::-1], 0)  # what terms from a place on can add
    n = postings.shape[1]
    if n <= k:
        return np.arange(n), query @ postings
    first = query @ postings[:, : 16 * k]
    least = np.partition(first, -k)[-k] if len(first) > k else -np.inf
    essential = int(np.argmax(rest < least)) if rest[-1] < least else len(order)
    scores = query[order[:essential]] @ postings[order[:essential]]
    alive = np.flatnonzero(scores + rest[essential] >= least)
    scores = scores[alive]
    for at in range(essential, len(order), 8):
        terms = order[at : at + 8]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        keep = scores + rest[min(at + 8, len(order))] >= least
        alive, scores = alive[keep], scores[keep]
    best = np.partition(scores, -k)[-k]
    return alive[scores >= best], scores[scores >= best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard: int = 8192, block: int = 2048) -> DataFrame:
    """The `k` vectors (id, vector of integers) with the highest inner product with each query
    (id, vector): query_id, rank, id, score. Ties go to the smaller id.

    Vectors are dealt out to shards of about `shard`, and queries to blocks of about `block`;
    a task searches one shard for one block, and the shards' results are merged.

    Shorter vectors count as if filled up with zeros. Rows without an id or vector take no
    part, nor do vectors with the query's own id. Of repeated rows each is a vector of its
    own, but a query that repeats is asked once. Where there are fewer than `k` vectors, all
    are returned; empty tables give no rows.
    """
    use = lambda df: df.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    vectors, queries = use(vectors), use(queries).dropDuplicates(["id"])
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, shard), (queries, block)))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumns({"shard": deal(shards, 1), "copy": F.monotonically_increasing_id()}).withColumn("block", every(blocks))
    queries = queries.withColumn("block", deal(blocks, 2)).withColumn("shard", every(shards))

    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        width = max([0, *(len(v) for t in (held, asked) for v in t["vector"])])
        matrix, wanted = _matrix(held, width), _matrix(asked, width)
        ids, found = held["id"].to_numpy(), []
        if len(ids):
            postings, limits = np.ascontiguousarray(matrix.T), np.stack([matrix.min(0), matrix.max(0)])
            for query_id, query in zip(asked["id"].to_numpy(), wanted):
                own = int((ids == query_id).sum())
                at, scores = max_score(query, postings, limits, k + own)
                other = ids[at] != query_id
                at, scores = at[other], scores[other]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    found = vectors.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        run, "query_id long, id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; inner products of integers below 2 ** 53 are exact in doubles."""
    column = table["vector"].combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    matrix = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(column)), sizes)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return matrix


def whole_steps(embedding: str, steps: int = 64) -> F.Column:
    """A vector's components in whole steps of 1 / `steps`; null if any is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(embedding, finite), F.transform(embedding, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all `embeddings` for every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_steps("embedding").alias("vector"))
    return top_k(rows, rows.where("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")
