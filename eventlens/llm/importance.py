"""Draw documents that resemble a target collection, by importance resampling.

A document's features are its words and pairs of neighbouring words, hashed to buckets. Each
bucket has a gain: how much more frequent its features are in the target than in the corpus.
A document's weight is the mean gain of its features, and Gumbel noise from its id turns the
highest weights into a draw without replacement.

Corpora repeat many lines, so texts are cut into segments at line ends. Each distinct line's
features are worked out once and count as often as the line occurs. Only the pairs of words
that reach over a line end belong to the document itself and are added separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.tables import stored
from eventlens.operators.ordered import ranks

BUCKETS = 10_000
BLOCK_BYTES = 1 << 20
#: Words of more bytes than this are hashed one at a time.
LONG_WORD = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _fed(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes from each start to its end."""
    state, lengths = state.copy(), ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        state[i] = zlib.crc32(data[starts[i] : ends[i]], int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    left = np.flatnonzero(lengths <= LONG_WORD)
    at = 0
    while len(left):
        now = state[left]
        state[left] = _CRC[(now ^ data[starts[left] + at]) & 0xFF] ^ (now >> 8)
        at += 1
        left = left[lengths[left] > at]
    return state


def _buckets(state: np.ndarray) -> np.ndarray:
    return ((state ^ np.uint32(0xFFFFFFFF)) % BUCKETS).astype(np.int16)


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, lower-case bytes, offsets, word starts, word ends) of blocks of whole texts."""
    data, offsets = words.string_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = np.concatenate([[False], _IN_WORD[part], [False]])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = own[:-1][np.diff(own) > 0]  # a word ends with its text, even if the next one goes on
        begins[edges] = inside[edges + 1]
        ends[edges] = inside[edges]
        yield first, _FOLD[part], own, np.flatnonzero(begins), np.flatnonzero(ends)
        first = last


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """A list for each of n rows, of the values that it owns; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _line_features(lines: DataFrame) -> DataFrame:
    """(line_id, n, features): the bucket of each word and word pair of each distinct line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets, starts, ends in _words(batch.column(2)):
                single = _fed(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, ends)
                owner = np.searchsorted(offsets, starts, "right") - 1
                pairs = np.flatnonzero(owner[1:] == owner[:-1])
                space = _CRC[(single[pairs] ^ 0x20) & 0xFF] ^ (single[pairs] >> 8)
                double = _fed(space, data, starts[pairs + 1], ends[pairs + 1])
                owners = np.concatenate([owner, owner[pairs]])
                order = np.argsort(owners, kind="stable")
                features = _buckets(np.concatenate([single, double]))[order]
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), _lists(features, owners[order], len(part))], ["line_id", "n", "features"]
                )

    return lines.select("line_id", "n", "line").mapInArrow(run, "line_id long, n long, features array<short>")


def _pairs_over_lines(docs: DataFrame) -> DataFrame:
    """`docs` (key, text, lines) with the bucket of each word pair that reaches over a line end in
    place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets, starts, ends in _words(batch.column(1)):
                owner = np.searchsorted(offsets, starts, "right") - 1
                line = np.concatenate([[0], np.cumsum(data == 0x0A)])[starts]
                last = np.flatnonzero((owner[1:] == owner[:-1]) & (line[1:] != line[:-1]))
                state = _fed(np.full(len(last), 0xFFFFFFFF, np.uint32), data, starts[last], ends[last])
                state = _CRC[(state ^ 0x20) & 0xFF] ^ (state >> 8)
                state = _fed(state, data, starts[last + 1], ends[last + 1])
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), _lists(_buckets(state), owner[last], len(part))], ["doc_id", "lines", "features"]
                )

    return docs.select("doc_id", "text", "lines").mapInArrow(run, "doc_id long, lines array<long>, features array<short>")


def _counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in rows (n, features), n times each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            lists = batch.column(1)
            times = batch.column(0).to_numpy()[lists.value_parent_indices().to_numpy()]
            total += np.bincount(lists.flatten().to_numpy(), times, BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = features.select("n", "features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # one row for each bucket, however large the corpus
        counts[bucket] = n
    return counts


def _sums(rows: DataFrame, key: str, gains: np.ndarray) -> DataFrame:
    """`rows` with the number of their features and the sum of their gains in place of them."""
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            limits = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy())])
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(limits)), pa.array(np.diff(sums[limits]))], [key, "n_features", "gain"]
            )

    return rows.select(key, "features").mapInArrow(run, f"{key} {kind}, n_features long, gain long")


def _segments(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct lines with their features, documents with their lines and the pairs between these)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    lines = rows.select(F.explode(F.split("text", "\n", -1)).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    lines = stored(_line_features(lines.select(F.xxhash64("line").alias("line_id"), "n", "line")), "line_features")
    keyed = rows.select("doc_id", "text", F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(line)).alias("lines"))
    # Once stored, a row's number stays the same, even if a task is run again.
    return lines, stored(_pairs_over_lines(keyed).withColumn("row", F.monotonically_increasing_id()), "document_lines")


def bucket_counts(lines: DataFrame, docs: DataFrame) -> np.ndarray:
    return _counts(lines) + _counts(docs.select(F.lit(1).cast("long").alias("n"), "features"))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; every
    bucket counts once more than it was seen."""
    more = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    part = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(part))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Weigh every document of `docs` (doc_id, text) by its likeness to the `target` texts (text), and
    draw `percent` of those with `min_words` words or more.

    Returns doc_id, n_features, weight (mean gain of the features, in thousandths, rounded down;
    0 without any), score (weight and noise) and rank (1 for the highest score drawn, ties to the
    smaller doc_id; null if not drawn).

    A null text has no words. A document without a doc_id has no score and is never drawn. Rows
    that share a doc_id have the same noise and are drawn one by one, in any order where they tie.
    An empty target, or an empty table, leaves all gains to the corpus alone. Other columns are left out.
    """
    lines, rows = _segments(docs)
    aimed = _segments(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(lines, rows), bucket_counts(*aimed))

    own = _sums(rows, "row", gains)
    uses = rows.select("row", F.explode("lines").alias("line_id")).groupBy("row", "line_id").agg(F.count("*").alias("times"))
    inner = uses.join(_sums(lines, "line_id", gains).where("n_features > 0"), "line_id")
    inner = inner.select("row", (F.col("times") * F.col("n_features")).alias("n_features"), (F.col("times") * F.col("gain")).alias("gain"))
    ids = rows.select("row", "doc_id", F.lit(0).cast("long").alias("n_features"), F.lit(0).cast("long").alias("gain"))
    parts = ids.unionByName(own.unionByName(inner), allowMissingColumns=True)
    summed = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_features").alias("n_features"), F.sum("gain").alias("gain"))
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(0)
    scored = summed.select("doc_id", "n_features", weight.cast("long").alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scores")

    # n words have n - 1 pairs.
    able = (F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    ranked = ranks(scored.where(able).withColumn("_low", -F.col("score")), [], ["_low", "doc_id"], "rank", bucket_width=1).drop("_low")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able | able.isNull()).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of the `documents` with its likeness to the `benchmark` texts, and a quarter of them drawn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet").select("text"))
