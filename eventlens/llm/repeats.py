"""Remove long passages that an earlier document has already.

The work follows a suffix tree that is cut off at a depth of `size` words and kept as tables,
because one popular passage can have more suffixes than a task can hold:

1. *Prefixes* split the suffixes. Each suffix is filed under the least hash among the short
   word runs at its beginning, so a run of neighbouring suffixes shares a prefix, and equal
   passages are filed alike in every document. Prefixes with one document have no repeats
   below them and are dropped with all their suffixes.
2. *Branches* are runs of suffixes filed together. Documents that continue alike share one
   branch, which stands for all of them under its smallest document.
3. *Deep nodes*: only where a prefix has several branches are these split into single
   suffixes. A node at full depth with two documents is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.tables import stored

#: Words in the runs whose least hash is a suffix's prefix key.
PREFIX_WORDS = 10


def _suffixes(block: words.Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with at least `size` words and one prefix key: (hash at full depth of
    each suffix, its first word, first suffix of each run, prefix key of each run)."""
    hashes, owners = block.hashes(), block.owners()
    least = words.window_hashes(hashes, min(PREFIX_WORDS, size))
    span, width = 1, size - min(PREFIX_WORDS, size) + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    starts = np.flatnonzero(owners[: max(0, len(owners) - size + 1)] == owners[size - 1 :])
    deep, least = words.window_hashes(hashes, size)[starts], least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (owners[starts[1:]] != owners[starts[:-1]])
    runs = np.flatnonzero(new)
    return deep, starts, runs, least[runs]


def prefixes(docs: DataFrame, size: int) -> DataFrame:
    """(prefix, doc_id) of all suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                _, starts, runs, keys = _suffixes(block, size)
                docs = batch.column(0).take(pa.array(block.first + block.owners()[starts[runs]]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), docs], ["prefix", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "prefix long, doc_id long")


def branches(docs: DataFrame, size: int) -> DataFrame:
    """The branches below the prefixes that each document lists in `shared`: doc_id, text_id,
    prefix, branch, start (first word), n and nodes (the hash of each of its n suffixes at full depth)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                deep, starts, runs, keys = _suffixes(block, size)
                owner = block.owners()[starts[runs]]
                shared = batch.column(3).slice(block.first, len(block))
                known = words.mix(shared.flatten().to_numpy().view(np.uint64) + shared.value_parent_indices().to_numpy().astype(np.uint64) * words.BASE)
                chosen = np.isin(words.mix(keys + owner.astype(np.uint64) * words.BASE), known)
                ends = np.append(runs[1:], len(starts))[chosen]
                begins, owner = runs[chosen], owner[chosen]
                counts = ends - begins
                limits = np.concatenate([[0], np.cumsum(counts)])
                nodes = deep[np.arange(limits[-1]) + np.repeat(begins - limits[:-1], counts)]
                rows = pa.array(block.first + owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows), batch.column(2).take(rows), pa.array(keys[chosen].view(np.int64)),
                        pa.array(words.run_hashes(deep, begins, ends).view(np.int64)),
                        pa.array(starts[begins] - block.bounds[owner]), pa.array(counts.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(nodes.view(np.int64))),
                    ],
                    ["doc_id", "text_id", "prefix", "branch", "start", "n", "nodes"],
                )

    return docs.select("doc_id", "text", "text_id", "shared").mapInArrow(
        run, "doc_id long, text_id long, prefix long, branch long, start long, n int, nodes array<long>"
    )


def repeated_suffixes(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_id, start, n): the words start to start + n - 1 each begin a run of `size`
    words that a document with a smaller id has too."""
    found = stored(prefixes(docs, size), "prefixes")
    several = lambda column, by: (F.min(column) < F.max(column)).alias(by)
    shared = found.groupBy("prefix").agg(several("doc_id", "shared")).where("shared").drop("shared")
    shared = found.join(shared, "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("shared"))
    rows = stored(branches(docs.join(shared, "doc_id"), size), "branches")

    # The first document of a branch stands for all; only its suffixes are ever split.
    heads = stored(rows.groupBy("prefix", "branch").agg(F.min("doc_id").alias("first")), "heads")
    whole = rows.select("doc_id", "text_id", "branch", "start", "n").join(heads, "branch").where("first < doc_id")
    whole = whole.select("doc_id", "text_id", "start", "n")

    split = heads.groupBy("prefix").agg(several("branch", "split")).where("split").drop("split")
    split = heads.join(split, "prefix").select("branch", F.col("first").alias("doc_id"))
    suffixes = rows.select("doc_id", "text_id", "branch", "start", "nodes").join(split, ["branch", "doc_id"]).select(
        "doc_id", "text_id", "start", F.posexplode("nodes").alias("nth", "node")
    ).select("doc_id", "text_id", (F.col("start") + F.col("nth")).alias("start"), "node")
    nodes = suffixes.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = suffixes.join(nodes, "node").where("first < doc_id").select("doc_id", "text_id", "start", F.lit(1).alias("n"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, size: int = 50, keep_layout: bool = True) -> DataFrame:
    """Remove each word of a run of `size` words that also stands in a document with a smaller
    doc_id. Runs are judged on the texts as they came in.

    Returns all columns of `docs` with the text that is left, n_words and n_removed. Texts
    that lose nothing stay as they are, and others keep the white space before each word; or,
    without `keep_layout`, the words of every text are joined by single spaces.

    A null text stays null with no words (empty without `keep_layout`). Rows without a doc_id
    keep their texts and take none from others. Rows that share a doc_id take nothing from
    each other. An empty table gives no rows. Columns of `docs` named n_words or n_removed are
    replaced.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_id", F.xxhash64("text"))
    found = repeated_suffixes(keyed.where("doc_id IS NOT NULL"), size)
    found = stored(found.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "n")).alias("_runs")), "runs")
    found = found.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_runs")

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(*others, "text").join(
        found, (F.col("doc_id").cast("long") == F.col("_doc")) & (F.xxhash64(text) == F.col("_text")), "left"
    )
    starts, lengths = F.col("_runs.start"), F.col("_runs.n").cast("array<long>")
    rows = rows.select(F.struct(*others).alias("row"), F.col("text").cast("string"), starts.alias("starts"), lengths.alias("n"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.select("row.*").schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                part = batch.slice(block.first, len(block))
                texts, removed = _without(block, part.column(2), part.column(3), size, keep_layout)
                if keep_layout:
                    texts = pa.compute.if_else(pa.array(removed > 0), texts, part.column(1).cast(texts.type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), texts, pa.array(np.diff(block.bounds)), pa.array(removed)], ["row", "text", "n_words", "n_removed"]
                )

    made = rows.mapInArrow(run, f"row struct<{','.join(f'`{k}`:{v}' for k, v in kinds.items())}>, text string, n_words long, n_removed long")
    order = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return made.select(*order, "n_words", "n_removed")


def _without(
    block: words.Block, starts: pa.Array, lengths: pa.Array, size: int, keep_layout: bool
) -> tuple[pa.Array, np.ndarray]:
    """The texts of a block without the words that runs from the given first words cover."""
    first = block.bounds[starts.value_parent_indices().to_numpy()] + starts.flatten().to_numpy()
    edges = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + lengths.flatten().to_numpy() + size - 1, -1)
    kept = np.cumsum(edges[:-1]) == 0
    owners = block.owners()
    removed = np.bincount(owners[~kept], minlength=len(block))

    ends, owners = block.ends[kept], owners[kept]
    if keep_layout:
        before = np.maximum(np.concatenate([[0], block.ends])[:-1], block.offsets[block.owners()])
        begins = before[kept]
    else:  # a byte before each word, for the space, but not before a text's first
        begins = block.starts[kept] - np.concatenate([[0], owners[1:] == owners[:-1]])[: len(ends)].astype(np.int64)
    counts = ends - begins
    limits = np.concatenate([[0], np.cumsum(counts)])
    data = block.data[np.arange(limits[-1]) + np.repeat(begins - limits[:-1], counts)] if len(ends) else np.empty(0, np.uint8)
    if not keep_layout:
        data[limits[:-1][begins < block.starts[kept]]] = 0x20
    offsets = limits[np.searchsorted(owners, np.arange(len(block) + 1))].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), removed


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the `documents` once passages of 50 words or more are removed
    that an earlier one has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs, keep_layout=False)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
