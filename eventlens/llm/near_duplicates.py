"""Groups of near-copies among documents, by sketches that are verified on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.tables import components, stored

#: Coordinates of a sketch, and how many of them a bucket key joins. Two documents with a
#: similarity of 0.8 share no bucket with a chance of 3 in a million.
COORDINATES, ROWS = 96, 4
#: Bytes of text on each side of a block of documents that are held against each other.
BLOCK_BYTES = 1 << 22
_SEEDS = np.random.default_rng(22).integers(0, 1 << 63, 2 * COORDINATES, np.uint64)
_EMPTY = np.uint64((1 << 64) - 1)


def sketch(hashes: np.ndarray, owners: np.ndarray, n: int, size: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketches (n, size) of n sets, given as elements and their sets.

    In each round every element falls into one coordinate, which keeps the least value. Early
    rounds place elements at random, and values grow from round to round, so a set is done as
    soon as it has filled all coordinates. From round `size` on, a round serves one coordinate
    with all elements: no coordinate stays empty. Sets agree in a coordinate with a chance
    equal to their similarity.
    """
    found = np.full(n * size, _EMPTY)
    for i in range(2 * size):
        mixed = words.mix(hashes ^ _SEEDS[i])
        place = mixed % np.uint64(size) if i < size else np.uint64(i - size)
        np.minimum.at(found, owners * size + place.astype(np.int64), np.uint64(i << 56) | (mixed >> np.uint64(8)))
        full = (found.reshape(n, size) != _EMPTY).all(1)
        left = ~full[owners]
        if not left.any():
            break
        hashes, owners = hashes[left], owners[left]
    return found.reshape(n, size)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, buckets) of each document. Equal sets have equal set_ids;
    documents without words have neither set_id nor buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                n = len(block)
                hashes, owners = words.shingles(block, shingle_words)
                counts = np.bincount(owners, minlength=n)
                sums = np.zeros((n, 2), np.uint64)
                np.add.at(sums[:, 0], owners, words.mix(hashes))
                np.add.at(sums[:, 1], owners, words.mix(hashes ^ _SEEDS[0]))
                bands = sketch(hashes, owners, n).reshape(n, -1, ROWS)
                bands = (bands * words.powers(words.BASE, ROWS)).sum(2, dtype=np.uint64)
                bands = words.mix(bands + np.arange(bands.shape[1], dtype=np.uint64) * words.BASE)
                ends = np.arange(n + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, n),
                        pa.array(counts),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends * np.int32(16)), pa.py_buffer(sums)]),
                        pa.ListArray.from_arrays(pa.array(ends * bands.shape[1]), pa.array(bands.view(np.int64).ravel())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "buckets"],
                )

    found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, buckets array<long>"
    )
    some = F.col("n_shingles") > 0
    return found.withColumns({"set_id": F.when(some, F.col("set_id")), "buckets": F.when(some, F.col("buckets"))})


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(a, b): each document of a bucket with the bucket's most popular one, which shares most
    buckets with others. What others were copied from is found there, and a bucket gives no
    more pairs than it has documents."""
    rows = nodes.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(rows.join(sizes, "bucket"), "buckets")
    popular = rows.groupBy("doc_id").agg(F.sum("size").alias("popularity"))
    best = rows.join(popular, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("popularity", -F.col("doc_id"))).alias("best")
    )
    best = best.select("bucket", (-F.col("best.col2")).alias("b"))
    return rows.join(best, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets of shingles overlap by `percent` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                n = len(part)
                hashes, owners = _sets(pa.concat_arrays([part.column(2), part.column(3)]), shingle_words)
                sizes = np.bincount(owners % n, minlength=n)
                order = np.lexsort((hashes, owners % n))
                hashes, owners = hashes[order], owners[order] % n
                same = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
                shared = np.bincount(owners[1:][same], minlength=n)
                keep[row : row + n] = 100 * shared >= percent * (sizes - shared)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["a", "b"])

    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _sets(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of the distinct shingles of each text."""
    found = [(hashes, rows + block.first) for block in words.blocks(column) for hashes, rows in [words.shingles(block, shingle_words)]]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))


def missing_links(
    pairs: DataFrame, groups: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Links (a, b) between groups that met in a bucket but aren't linked by its popular document.

    Around each popular document, the ones outside its group are held against all that shared
    a bucket with it, in blocks with about `block_bytes` of text on each side, so a large group
    is spread over tasks. A block returns only links that join what is not yet joined there:
    fewer than it has documents, however many of them are alike.
    """
    around = pairs.unionByName(pairs.select(F.col("b").alias("a"), "b").distinct()).select(F.col("a").alias("doc_id"), "b")
    group = groups.select(F.col("id").alias("doc_id"), "component")
    around = around.join(group, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    inside = group.select(F.col("doc_id").alias("b"), F.col("component").alias("home"))
    around = around.join(inside, "b", "left").withColumn("outside", F.col("component") != F.coalesce("home", "b"))
    lengths = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    around = stored(around.join(lengths, "doc_id"), "around")
    outsiders = F.sum(F.when(F.col("outside"), F.col("bytes")))
    sizes = around.groupBy("b").agg(F.sum("bytes").alias("all"), outsiders.alias("outsiders")).where("outsiders IS NOT NULL")
    around = around.drop("bytes").join(sizes, "b")
    part = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / block_bytes)).cast("int")
    pick = lambda n, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), part(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), part(n) - 1))
    held = around.select("b", "doc_id", "component", F.lit(False).alias("asks"), pick("all", 1).alias("x"), every("outsiders").alias("y"))
    asking = around.where("outside").select("b", "doc_id", "component", F.lit(True).alias("asks"), every("all").alias("x"), pick("outsiders", 2).alias("y"))
    rows = held.unionByName(asking).join(texts, "doc_id")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, kinds = table["doc_id"].to_numpy(), table["component"].to_numpy().copy()
        asks = table["asks"].to_numpy()
        hashes, owners = _sets(pa.concat_arrays(table["text"].chunks), shingle_words)
        sizes, links = np.bincount(owners, minlength=len(ids)), []
        width = max(256, (1 << 23) // len(ids))  # shingles counted at a time
        for some in np.array_split(np.flatnonzero(asks), max(1, asks.sum() // 32)):
            known = np.unique(hashes[np.isin(owners, some)])
            if not len(known):
                continue
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hits = np.flatnonzero(known[at] == hashes)
            hits = hits[np.argsort(at[hits])]
            shared = np.zeros((len(some), len(ids)), np.int64)
            for low in range(0, len(known), width):
                near = hits[slice(*np.searchsorted(at[hits], [low, low + width]))]
                matrix = np.zeros((len(ids), width), np.float32)
                matrix[owners[near], at[near] - low] = 1
                shared += (matrix[some] @ matrix.T).astype(np.int64)
            alike = (100 * shared >= percent * (sizes[some][:, None] + sizes - shared)) & ~asks
            for row, near in zip(some, alike):
                near = np.flatnonzero(near)
                joined, first = np.unique(kinds[near], return_index=True)
                new = joined != kinds[row]
                links += [(ids[row], other) for other in ids[near[first[new]]]]
                kinds[np.isin(kinds, joined[new])] = kinds[row]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return rows.groupBy("b", "x", "y").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of word shingles overlap by `percent` or more,
    directly or through others: doc_id, n_shingles, component_id (the group's smallest doc_id)
    and kept (true for that document).

    Documents with equal sets count as one from the start, however many there are. Buckets of
    sketches propose pairs, and whole texts decide on them.

    A null or empty text has no shingles and is linked with nothing; letters A to Z count as a
    to z. Rows that share an id are one document, linked by any of its texts. Rows without an
    id join the group of their copies and are kept if they have none. An empty table gives no
    rows; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(sketches(docs, shingle_words), "sketches")
    copies = found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    nodes = found.join(copies, "set_id").where("doc_id = first").select("doc_id", "buckets").distinct()
    pairs = stored(shared_buckets(nodes), "pairs")
    near = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(near.hint("merge"), "doc_id"), "candidates")  # one plan at every size

    links = stored(verified(pairs, texts, shingle_words, percent), "links")
    groups = components(links)
    more = stored(missing_links(pairs, groups, texts, shingle_words, percent), "more-links")
    if not more.isEmpty():
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    component = F.coalesce("component", "first", "doc_id")
    return (
        found.join(copies, "set_id", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among `documents`, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
