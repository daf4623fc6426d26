"""Score documents for toxicity by the labelled examples that are nearest to them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.tables import possibly_in, stored

#: Features are words, and of longer words also so many first letters: that joins forms of a word.
STEM = 6
#: Labelled documents that scores compare with, at most: those with the least hashes.
EXAMPLES = 4096
#: Examples that vote on a document, examples in a block of the index, and blocks that are searched
#: before any is passed over.
NEIGHBOURS, BLOCK, FIRST = 15, 64, 4
#: Share of the examples from which on a feature is common.
COMMON = 1 / 32
#: Texts whose common features are summed up at once.
TOGETHER = 64


def _distinct(block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, text, times) of the distinct features of each text, in order of texts."""
    hashes, owners = block.stem_hashes(STEM)
    hashes = hashes.view(np.int64)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])])[: len(hashes)])
    return hashes[new], owners[new], np.diff(np.append(new, len(hashes)))


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, features, counts) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found, owners, counts = _distinct(block)
                limits = pa.array(np.searchsorted(owners, np.arange(len(block) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.ListArray.from_arrays(limits, pa.array(found)),
                     pa.ListArray.from_arrays(limits, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "features", "counts"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, features array<long>, counts array<int>"
    )


def _places(features: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each `found` feature in the sorted `features`, and whether it is there at all."""
    places = np.minimum(np.searchsorted(features, found), max(0, len(features) - 1))
    return places, features[places] == found if len(features) else np.zeros(len(found), bool)


def feature_counts(texts: DataFrame, labels: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(feature, n, n_toxic) for each of the `wanted` features, which are sorted: how many of the
    texts (doc_id, text) with a label (doc_id, toxic) have it, and how many of those are toxic.

    Texts become lists of wanted features where they are read. So the join with the labels moves no
    texts, and after it only each task's sums are shuffled."""
    held = texts.sparkSession.sparkContext.broadcast(wanted)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found, owners, _ = _distinct(block)
                places, known = _places(held.value, found)
                limits = pa.array(np.searchsorted(owners[known], np.arange(len(block) + 1)).astype(np.int32))
                lists = pa.ListArray.from_arrays(limits, pa.array(places[known].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), lists], ["doc_id", "places"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, n_toxic = np.zeros((2, len(held.value)), np.int64)
        for batch in batches:
            places = batch.column(1).flatten().to_numpy()
            toxic = np.repeat(batch.column(0).to_numpy() == 1, pa.compute.list_value_length(batch.column(1)).to_numpy())
            n += np.bincount(places, minlength=len(n))
            n_toxic += np.bincount(places[toxic], minlength=len(n))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held.value[seen]), pa.array(n[seen]), pa.array(n_toxic[seen])], ["feature", "n", "n_toxic"])

    lists = texts.select("doc_id", "text").mapInArrow(listed, "doc_id long, places array<int>")
    labelled = lists.join(labels.hint("shuffle_hash"), "doc_id")  # one plan at every size, and no sort of lists
    counts = labelled.select(F.col("toxic").cast("long"), "places").mapInArrow(summed, "feature long, n long, n_toxic long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def _spread(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position of several ranges, and the range that it is from."""
    counts = ends - begins
    shifts = begins - np.cumsum(counts) + counts
    return np.arange(counts.sum()) + np.repeat(shifts, counts), np.repeat(np.arange(len(counts)), counts)


@dataclass
class Index:
    """Examples as unit TF-IDF vectors in posting lists, cut into blocks of examples.

    Feature f has the list parts lists[f] to lists[f + 1]. Part p covers the block blocks[p] with
    the postings parts[p] to parts[p + 1] (examples and their values); none is above peaks[p].
    """

    features: np.ndarray  # sorted
    weights: np.ndarray  # of each feature
    lists: np.ndarray
    blocks: np.ndarray
    peaks: np.ndarray
    parts: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    rows: np.ndarray  # of each feature: its row in `common`, or -1
    common: np.ndarray  # (row, example): the values of features that many examples have
    ids: np.ndarray  # of each example
    toxic: np.ndarray
    base: float  # share of toxic documents among all labelled ones
    slope: tuple[float, float] = (1.0, 0.0)  # votes to log odds

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit vector of a text: places in `features` and values. Features that no example has are left out."""
        places, known = _places(self.features, found)
        values = (1 + np.log(counts[known])) * self.weights[places[known]]
        return places[known], values / max(np.linalg.norm(values), 1e-300)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], skip: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's vector, the NEIGHBOURS examples with the largest cosines above 0, exactly,
        and those cosines. `skip` names an example for each text that is not its neighbour.

        Common features are summed up for all examples and several texts at once. With those sums,
        the peaks of the rare ones bound what a block can hold. The blocks with the highest bounds
        are searched first, then only those that can still hold a nearer example than the ones found.
        """
        for first in range(0, len(texts), TOGETHER):
            some = texts[first : first + TOGETHER]
            inputs = np.zeros((len(some), len(self.common)), np.float32)
            for row, (places, values) in zip(inputs, some):
                common = self.rows[places] >= 0
                row[self.rows[places[common]]] = values[common]
            sums = inputs @ self.common
            if skip is not None:
                sums[np.arange(len(some)), skip[first : first + len(some)]] = -np.inf
            for cosines, (places, values) in zip(sums, some):
                rare = self.rows[places] < 0
                yield self._nearest(cosines, places[rare], values[rare])

    def _nearest(self, cosines: np.ndarray, rare: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given each one's sum over common features and a text's rare ones."""
        parts, feature = _spread(self.lists[rare], self.lists[rare + 1])
        blocks, values, least = self.blocks[parts], values[feature], 0.0
        bounds = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK))
        bounds = bounds + np.bincount(blocks, self.peaks[parts] * values, len(bounds))
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST]] = True
        for searched in (first, ~first):
            chosen = (searched & (bounds >= least - 1e-5))[blocks]
            postings, part = _spread(self.parts[parts[chosen]], self.parts[parts[chosen] + 1])
            if len(postings):
                cosines = cosines + np.bincount(self.examples[postings], self.values[postings] * values[chosen][part], len(cosines))
            if len(cosines) > NEIGHBOURS:
                least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS]
        near = np.flatnonzero((cosines >= least) & (cosines > 0))
        near = near[np.lexsort((near, -cosines[near]))[:NEIGHBOURS]]
        return near, np.minimum(cosines[near].astype(float), 1.0)

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of the neighbours' labels, each weighted by its nearness, with `base` as one vote."""
        weights = 1 / (1.05 - cosines)
        share = (weights @ self.toxic[near] + self.base) / (weights.sum() + 1)
        return float(np.log((share + 0.01) / (1.01 - share)))

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-self.slope[0] * vote - self.slope[1])))


def learn(docs: DataFrame, labels: DataFrame) -> Index:
    """Build the index from documents (doc_id, text) that `labels` (doc_id, toxic) marks as 1 or 0;
    rows with other labels or without an id teach nothing.

    Every word of the examples is a feature. It weighs more the rarer it is, and more again if it
    surely comes more often in toxic documents; both are counted over all labelled documents. The
    examples, toxic or not, are a bounded sample. Scores are calibrated on the examples, each
    judged without itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.where("toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    labels = stored(labels, "labels")
    labelled = stored(texts.select("doc_id").join(labels, "doc_id"), "labelled")
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    examples = F.broadcast(stored(labelled.distinct().orderBy(*order).limit(EXAMPLES), "examples"))  # EXAMPLES rows at most
    found = stored(features(texts.join(examples, "doc_id", "left_semi")).join(examples, "doc_id"), "example-features")
    wanted = stored(found.select(F.explode("features").alias("feature")).distinct(), "features")
    wanted = np.sort(wanted.toArrow()["feature"].to_numpy())  # as many as the index has
    counted = feature_counts(possibly_in(texts, labelled, "doc_id", n), labels, wanted)
    sample = found.orderBy(*order, F.xxhash64("features")).limit(EXAMPLES).toArrow().combine_chunks()
    return _index(sample, stored(counted, "counts").orderBy("feature").toArrow(), n, n_toxic)


def _weights(seen: np.ndarray, toxic: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """Inverse document frequency, times 1 plus the log odds ratio by which a feature marks toxic
    documents, less two standard errors, if that is above 0."""
    clean = seen - toxic
    ratio = np.log((toxic + 0.5) / (clean + 0.5) * (n - n_toxic + 0.5) / (n_toxic + 0.5))
    return np.log(1 + n / seen) * (1 + np.maximum(0, ratio - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))))


def _flat(sample: pa.Table, name: str) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in sample[name].chunks] or [pa.array([], pa.int64())]).to_numpy()


def _lists(sample: pa.Table, counted: pa.Table, n: int, n_toxic: int) -> tuple[Index, np.ndarray]:
    """The index of a sample of examples, and the row of the sample that each example is from."""
    known = counted["feature"].to_numpy()
    weights = _weights(counted["n"].to_numpy().astype(float), counted["n_toxic"].to_numpy(), n, n_toxic)
    sizes = pa.compute.list_value_length(sample["features"]).to_numpy().astype(np.int64)
    places = np.searchsorted(known, _flat(sample, "features")).astype(np.int32)
    owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    values = (1 + np.log(_flat(sample, "counts"), dtype=np.float32)) * weights.astype(np.float32)[places]
    values /= np.sqrt(np.bincount(owners, values**2, len(sizes))).astype(np.float32)[owners]

    # Examples with the same strongest feature stand together, so that blocks differ in their peaks.
    strongest = np.full(len(sizes), -1)
    by_value = np.argsort(values, kind="stable")
    strongest[owners[by_value]] = places[by_value]
    order = np.argsort(strongest, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))

    examples = rank[owners]
    by_feature = np.lexsort((examples, places))
    places, examples, values = places[by_feature], examples[by_feature], values[by_feature]
    blocks = examples // BLOCK
    parts = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (blocks[1:] != blocks[:-1])])[: len(places)])
    peaks = np.maximum.reduceat(values, parts) if len(parts) else values
    often = np.bincount(places, minlength=len(known)) > COMMON * len(sizes)
    rows = np.where(often, np.cumsum(often) - 1, -1)
    common = np.zeros((np.count_nonzero(often), len(sizes)), np.float32)
    common[rows[places[often[places]]], examples[often[places]]] = values[often[places]]
    index = Index(
        known, weights, np.searchsorted(places[parts], np.arange(len(known) + 1)), blocks[parts].astype(np.int32), peaks.astype(np.float32),
        np.append(parts, len(places)).astype(np.int32), examples.astype(np.int32), values.astype(np.float32), rows, common,
        sample["doc_id"].to_numpy()[order], sample["toxic"].to_numpy()[order].astype(float), (n_toxic + 0.5) / (n + 10),
    )
    return index, order


def _index(sample: pa.Table, counted: pa.Table, n: int, n_toxic: int) -> Index:
    """The index of a sample of examples, with scores calibrated on them."""
    index, order = _lists(sample, counted, n, n_toxic)
    found, counts = _flat(sample, "features"), _flat(sample, "counts")
    limits = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(sample["features"]).to_numpy().astype(np.int64))])
    votes = []
    for first in range(0, len(order), TOGETHER):
        some = order[first : first + TOGETHER]
        own = [index.vector(found[limits[i] : limits[i + 1]], counts[limits[i] : limits[i + 1]]) for i in some]
        votes += [index.vote(*near) for near in index.nearest(own, np.arange(first, first + len(some)))]
    votes, marks = np.array([*votes, -4.0, 4.0]), np.array([*index.toxic, 0.0, 1.0])
    slope = np.array([1.0, 0.0])
    inputs = np.stack([votes, np.ones(len(votes))], 1)
    for _ in range(20):  # logistic regression by Newton's method, held close to where it starts
        p = 1 / (1 + np.exp(-inputs @ slope))
        gradient = inputs.T @ (marks - p) - 0.1 * (slope - [1, 0])
        slope = slope + np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + 0.1 * np.eye(2), gradient)
    index.slope = float(slope[0]), float(slope[1])
    return index


def toxicity(docs: DataFrame, index: Index) -> DataFrame:
    """Score each document (doc_id, text): doc_id, score (0 to 1; higher: more likely toxic),
    predicted (1 from 0.5 on, else 0) and evidence (the nearest examples and their cosines).

    A text that shares no word with any example, such as a null or empty one, has no neighbours
    and gets the share of toxic documents among all labelled ones. Each row is scored by its text
    alone. An empty table gives no rows; other columns are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        kind = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found, owners, counts = _distinct(block)
                limits = np.searchsorted(owners, np.arange(len(block) + 1))
                vectors = [index.vector(found[a:b], counts[a:b]) for a, b in zip(limits[:-1], limits[1:])]
                nearest = list(index.nearest(vectors))
                scores = np.array([index.score(index.vote(*near)) if len(v[0]) else index.base for near, v in zip(nearest, vectors)])
                near, cosines = (np.concatenate(x) for x in zip(*nearest))
                ends = np.cumsum([0, *(len(n) for n, _ in nearest)]).astype(np.int32)
                evidence = pa.StructArray.from_arrays([pa.array(index.ids[near]), pa.array(cosines)], fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends), evidence)],
                    ["doc_id", "score", "predicted", "evidence"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int, evidence array<struct<doc_id:long,cosine:double>>"
    )


def held_out() -> F.Column:
    """Documents whose labels are kept from learning: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents`, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = learn(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return toxicity(docs, index).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")
