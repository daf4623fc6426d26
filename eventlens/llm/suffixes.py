"""Cut out every long string that stands in the corpus more than once, wherever that is.

A suffix array would bring equal strings together, but it has an entry of several bytes for
each byte of text. It is therefore built in blocks, and only where long ties can be:

1. *Cover sample*: a difference cover picks about a tenth of all positions, such that any two
   places in any texts have sampled positions at the same short distance after them. These
   suffixes are ranked first. Two strings of `size` bytes can only be equal if a sampled
   suffix inside them ties with another one over most of that length.
2. *Buckets*: the suffixes that have such a tie ahead are dealt out to buckets by their first
   `size` bytes. Each bucket is sorted by itself in one task, which keeps one entry for each
   distinct string, however often it comes. A few rounds, each with its share of the buckets,
   keep what lies on disk small.

Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from eventlens.llm import words
from eventlens.llm.tables import stored

#: Perfect difference covers by period: every distance modulo the period is the difference of two members.
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 17, 21, 58, 65, 73, 100, 105, 111, 124),
}
BLOCK_BYTES = 2 << 20
#: Suffixes in a bucket, about, where more than the least number of buckets are needed.
BUCKET = 2_000_000
BUCKETS = 256
ROUNDS = 4


def _period(size: int) -> int:
    return max((p for p in COVERS if 3 * p <= size), default=min(COVERS))


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) of blocks of whole texts."""
    data, offsets = words.string_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _packed(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct groups of sorted `groups`, and the bytes of each column's values in each."""
    limits = np.append(np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), len(groups))
    pack = lambda c: pa.Array.from_buffers(
        pa.binary(), len(limits) - 1, [None, pa.py_buffer((limits * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]
    )
    return groups[limits[:-1]], [pack(c) for c in columns]


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if data and offsets[-1] > offsets[0] else np.empty(0, kind)


def _dealt(texts: DataFrame, choose: Callable, length: int, buckets: int, low: int, high: int) -> DataFrame:
    """The suffixes that start where `choose` says, dealt out by their first `length` bytes to the
    buckets `low` to `high` - 1: (bucket, keys, texts, starts), the last three packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in _blocks(batch.column(1)):
                places = choose(offsets, batch.slice(first, len(offsets) - 1))
                keys = words.run_hashes(words.BYTE_VALUES[data], places, places + length)
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                order = order[np.searchsorted(bucket[order], low) : np.searchsorted(bucket[order], high)]
                if len(order):
                    owner = np.searchsorted(offsets, places[order], "right") - 1
                    starts = (places[order] - offsets[owner]).astype(np.int32)
                    found, columns = _packed(bucket[order], keys[order], ids[first + owner], starts)
                    yield pa.RecordBatch.from_arrays([pa.array(found), *columns], ["bucket", "keys", "texts", "starts"])

    return texts.mapInArrow(run, "bucket int, keys binary, texts binary, starts binary")


def _sorted(suffixes: DataFrame, buckets: int) -> DataFrame:
    """Sort each bucket, and return the suffixes that tie with another one: (shelf, texts, starts), the
    last two packed. A shelf holds texts with neighbouring ids; there are as many as buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, new, at = None, [], None

        def merge() -> Iterator[pa.RecordBatch]:
            """Sort what has come with what is known; of equal suffixes, one stays to compare with."""
            nonlocal known, new
            parts = [known, *new] if known else new
            keys, texts, starts, told = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            tied = np.diff(np.append(heads, len(keys))) > 1
            fresh = order[np.repeat(tied, np.diff(np.append(heads, len(keys)))) & ~told[order]]
            known, new = (keys[heads], texts[order[heads]], starts[order[heads]], tied | told[order[heads]]), []
            if len(fresh):
                fresh = fresh[np.lexsort((starts[fresh], texts[fresh]))]
                shelf = ((texts[fresh] >> 32) + (1 << 31)) * buckets >> 32
                found, columns = _packed(shelf.astype(np.int32), texts[fresh], starts[fresh])
                yield pa.RecordBatch.from_arrays([pa.array(found), *columns], ["shelf", "texts", "starts"])

        for batch in batches:
            numbers = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                if numbers[low] != at:
                    if new:
                        yield from merge()
                    known, at = None, numbers[low]
                part = batch.slice(low, high - low)
                columns = [_unpacked(part.column(i), kind) for i, kind in ((1, np.uint64), (2, np.int64), (3, np.int32))]
                new.append((*columns, np.zeros(len(columns[0]), bool)))
                if sum(len(x[0]) for x in new) > max(BUCKET // 4, len(known[0]) if known else 0):
                    yield from merge()
        if new:
            yield from merge()

    dealt = suffixes.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "shelf int, texts binary, starts binary")


def _cover_sample(size: int) -> Callable:
    period = _period(size)
    length = size - period + 1

    def choose(offsets: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        rounds = -(-counts // period)
        owner = np.repeat(np.arange(len(counts)), rounds)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(rounds) - rounds, rounds)
        starts = (turn[:, None] * period + np.array(COVERS[period])).ravel()
        owner = np.repeat(owner, len(COVERS[period]))
        inside = starts < counts[owner]
        return (offsets[owner] + starts)[inside]

    return choose


def _before_ties(size: int) -> Callable:
    def choose(offsets: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        places = np.flatnonzero(_inside(offsets, batch.column(2), batch.column(3)))
        return places[places + size <= offsets[np.searchsorted(offsets, places, "right")]]

    return choose


def _inside(offsets: np.ndarray, begins: pa.Array, ends: pa.Array) -> np.ndarray:
    """Which bytes of a block of texts are inside the texts' spans."""
    base = offsets[begins.value_parent_indices().to_numpy()]
    edges = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(edges, base + begins.flatten().to_numpy(), 1)
    np.add.at(edges, base + ends.flatten().to_numpy(), -1)
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def _spans(tied: DataFrame, before: int, after: int) -> DataFrame:
    """The runs of bytes from `before` bytes before tied suffixes to `after` bytes after their start:
    (text_id, begins, ends)."""

    def run(shelf: pa.Table) -> pa.Table:
        texts, starts = (np.concatenate([_unpacked(c, kind) for c in shelf.column(name).chunks]) for name, kind in (("texts", np.int64), ("starts", np.int32)))
        order = np.lexsort((starts, texts))
        texts, starts = texts[order], starts[order]
        new_text = np.diff(texts, prepend=texts[:1] - 1) != 0
        heads = np.flatnonzero(new_text | (np.diff(starts, prepend=0) > before + after))
        begins, ends = np.maximum(starts[heads] - before, 0), starts[np.append(heads[1:], len(starts)) - 1] + after
        limits = pa.array(np.append(np.flatnonzero(new_text[heads]), len(heads)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(limits, pa.array(x.astype(np.int32))) for x in (begins, ends)]
        return pa.Table.from_arrays([pa.array(texts[new_text]), *lists], ["text_id", "begins", "ends"])

    return tied.groupBy("shelf").applyInArrow(run, "text_id long, begins array<int>, ends array<int>")


def _buckets(suffixes: int) -> int:
    return max(BUCKETS, suffixes // BUCKET)


def repeated_strings(texts: DataFrame, size: int) -> DataFrame:
    """(text_id, begins, ends): the bytes of the distinct `texts` (text_id, text) inside a string of `size`
    bytes that also starts anywhere else in them, as spans that may overlap."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    period = _period(size)
    buckets = _buckets(total * len(COVERS[period]) // period)
    ties = _sorted(_dealt(texts, _cover_sample(size), size - period + 1, buckets, 0, buckets), buckets)
    ties = stored(_spans(ties, period - 1, 1), "cover_ties")
    tied = stored(texts.join(ties, "text_id").select("text_id", "text", "begins", "ends"), "tied_texts")

    total = tied.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = _buckets(total) // ROUNDS
    found = None
    for low in range(0, ROUNDS * share, share):
        dealt = _dealt(tied, _before_ties(size), size, ROUNDS * share, low, low + share)
        part = stored(_spans(_sorted(dealt, share), 0, size), "repeated_strings")  # one span stands for many starts
        found = part if found is None else found.unionByName(part)
    flat = [F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends")]
    return found.groupBy("text_id").agg(*flat)


def cut_repeated_strings(docs: DataFrame, size: int = 400) -> DataFrame:
    """Cut out each byte of a string of `size` bytes that also starts anywhere else, in another
    document or the same one. Every place loses it, the first one included; overlaps count, and
    strings are judged on the texts as they came in.

    Returns all columns of `docs` but `text`, and: kept (the bytes that are left, joined; a cut may
    fall inside a character), n_bytes, n_removed and n_spans (removed runs of bytes). Columns of
    those names in `docs` are replaced. A null text counts as empty. Rows are matched by their
    texts, so null and repeated ids do no harm; repeated rows are copies of each other and lose
    all their text if it has `size` bytes. An empty table gives no rows.
    """
    if size < 3 * min(COVERS):
        raise ValueError(f"size must be at least {3 * min(COVERS)}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long = docs.select(text.alias("text")).where(F.octet_length("text") >= size)
    texts = long.groupBy(F.xxhash64("text").alias("text_id")).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = stored(texts, "distinct_texts")
    copies = texts.where("copies > 1").select("text_id", F.array(F.lit(0)).alias("begins"), F.array(F.octet_length("text")).alias("ends"))
    inner = repeated_strings(texts.select("text_id", "text"), size).join(copies, "text_id", "left_anti")
    cuts = stored(copies.unionByName(inner), "cuts").withColumnRenamed("text_id", "_id")

    made = ("text", "kept", "n_bytes", "n_removed", "n_spans")
    others = [c for c in docs.columns if c not in made]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), text.alias("text"))
    rows = rows.join(cuts, F.xxhash64("text") == F.col("_id"), "left").select(
        "row", "text", *[F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in ("begins", "ends")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in _blocks(batch.column(1)):
                part = batch.slice(first, len(offsets) - 1)
                kept, removed, spans = _without(data, offsets, part.column(2), part.column(3))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), kept, pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans)],
                    ["row", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    counts = [StructField(c, LongType()) for c in made[2:]]
    result = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("kept", BinaryType()), *counts]))
    return result.select(*[F.col("row")[c].alias(c) for c in others], *made[1:])


def _without(data: np.ndarray, offsets: np.ndarray, begins: pa.Array, ends: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(bytes left, number removed, removed runs) of each text of a block."""
    gone = _inside(offsets, begins, ends)
    before = np.concatenate([[0], np.cumsum(gone)])[offsets]
    kept = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets - before).astype(np.int32)), pa.py_buffer(data[~gone])]
    )
    heads = gone & ~np.concatenate([[False], gone])[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    heads[firsts] = gone[firsts]
    return kept, np.diff(before), np.diff(np.concatenate([[0], np.cumsum(heads)])[offsets])


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the `documents` once strings of 400 bytes that stand in them more
    than once are cut out everywhere."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = cut_repeated_strings(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
