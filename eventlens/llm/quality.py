"""Reject documents whose statistics are far from those of their language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: Statistics of a document, transformed so that those of ordinary texts are near normal, and the
#: least deviation that each is taken to have. It keeps statistics that are 0 nearly everywhere
#: from making the covariance singular.
STATISTICS = {
    "log(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.3,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_marks / n_words)": 0.08,
}
#: Share of a group's documents that its estimate rests on.
CORE = 0.75
#: Estimates go on until no determinant falls by more than this share in a step.
SETTLED = 0.01
#: Estimates that are sent to every task, at most (under 1 KB each); more are joined by key.
FEW_ESTIMATES = 30000
#: Documents that the common center, and the common spread around groups' centers, count for in
#: each group's own.
COMMON = 5, 50
#: Squared distance beyond which a document is rejected.
CUTOFF = 30.0


def text_statistics(block: words.Block) -> dict[str, np.ndarray]:
    """The COUNTS of each text of a block."""
    n, data, owners = len(block), block.data, block.owners()
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    places = block.character_starts()
    chars = np.searchsorted(places, block.ends) - np.searchsorted(places, block.starts)

    cuts = np.zeros(len(data) + 1, bool)
    cuts[block.offsets] = True
    cuts[1:] |= data == 10
    cuts = np.flatnonzero(cuts[: len(data)])
    ends = np.append(cuts[1:], len(data))
    line = np.searchsorted(block.offsets, cuts, "right") - 1
    filled = np.searchsorted(block.starts, cuts) < np.searchsorted(block.starts, ends)
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    hashes = words.run_hashes(words.BYTE_VALUES[data], cuts, ends)
    again = pd.Series(_keyed(hashes, line)).duplicated().to_numpy() & filled

    windows = words.window_hashes(block.hashes(), 3)
    starts = np.flatnonzero(owners[: len(windows)] == owners[2:]) if len(windows) else np.empty(0, int)
    repeated = starts[pd.Series(_keyed(windows[starts], owners[starts])).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(owners) + 1, np.int64)
    edges[repeated] += 1
    np.add.at(edges, repeated + 3, -1)
    return {
        "n_words": np.diff(block.bounds),
        "word_chars": np.bincount(owners, chars, n).astype(np.int64),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line[again], minlength=n),
        "n_repeat_words": np.bincount(owners[np.cumsum(edges[:-1]) > 0], minlength=n),
        "n_lines": np.bincount(line[filled], minlength=n),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
        "n_marks": per_text((data == 33) | (data == 63)),
    }


def _keyed(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return words.mix(hashes + texts.astype(np.uint64) * words.BASE)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, lang, source) and the COUNTS of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(4)):
                keys = batch.slice(block.first, len(block)).columns[:4]
                counts = [pa.array(v) for v in text_statistics(block).values()]
                yield pa.RecordBatch.from_arrays([*keys, *counts], ["doc_id", "text_id", "lang", "source", *COUNTS])

    text = F.col("text").cast("string")
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), *keys, text.alias("text")).mapInArrow(
        run, "doc_id long, text_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of `v` from the estimate in `center` and `inverse`."""
    p = len(STATISTICS)
    gap = [F.col("v")[i] - F.col("center")[i] for i in range(p)]
    return sum(F.col("inverse")[i * p + j] * gap[i] * gap[j] * (1 if i == j else 2) for i in range(p) for j in range(i + 1))


def _first_estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Where the search for each group's core starts: its medians, with the spread that ordinary
    texts have; its medians, with its own quartiles' spread; and its means and deviations."""
    p = len(STATISTICS)
    each = lambda f: F.array(*(f(F.col("v")[i]) for i in range(p)))
    quartile = lambda share: each(lambda x: F.percentile_approx(x, share, 1000))
    found = rows.groupBy(*keys).agg(
        quartile(0.25).alias("low"), quartile(0.5).alias("median"), quartile(0.75).alias("high"),
        each(F.avg).alias("mean"), each(F.stddev_pop).alias("deviation"),
    )
    usual = [F.lit(s) for s in STATISTICS.values()]
    quarters = [F.greatest((F.col("high")[i] - F.col("low")[i]) / 1.349, usual[i]) for i in range(p)]
    deviations = [F.greatest(F.col("deviation")[i], usual[i]) for i in range(p)]
    diagonal = lambda spread: F.array(*(1 / spread[i] ** 2 if i == j else F.lit(0.0) for i in range(p) for j in range(p)))
    starts = [("median", usual), ("median", quarters), ("mean", deviations)]
    start = F.explode(F.array(*(
        F.struct(F.lit(n).alias("start"), F.col(center).alias("center"), diagonal(spread).alias("inverse"))
        for n, (center, spread) in enumerate(starts)
    )))
    return found.select(*keys, start.alias("s")).select(*keys, "s.*")


def _core_sums(rows: DataFrame, estimates: DataFrame, keys: list[str], few: bool) -> DataFrame:
    """Size, mean and covariances of the CORE share of each group's rows that lie closest to its estimate."""
    p, groups = len(STATISTICS), [*keys, "start"]
    sent = F.broadcast if few else lambda df: df
    measured = rows.join(sent(estimates), keys).select(*groups, "v", _distance().alias("distance"))
    limits = measured.groupBy(*groups).agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
    return measured.join(sent(limits), groups).where("distance <= limit").groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(F.col("v")[i]) for i in range(p))).alias("mean"),
        F.array(*(F.covar_pop(F.col("v")[i], F.col("v")[j]) for i in range(p) for j in range(i + 1))).alias("spread"),
    )


def _improved(sums: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """The estimates that follow from the sums over cores, where they have a smaller determinant."""
    p, groups = len(STATISTICS), [*keys, "start"]
    share = lambda column, size: F.array(*(F.sum(F.col("n") * F.col(column)[i]) / F.sum("n") for i in range(size)))
    common = sums.groupBy("start").agg(share("mean", p).alias("mean"), share("spread", p * (p + 1) // 2).alias("spread"))
    common = {r.start: (np.array(r["mean"]), np.array(r.spread)) for r in common.collect()}  # a row for each start

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                center, inverse, size = steadied(row.n, row.mean, row.spread, *common[row.start])
                falls = size < row.size - SETTLED
                rows.append((*row[: len(groups)], *((center, inverse, size) if falls else (row.center, row.inverse, row.size)), falls))
            yield pd.DataFrame(rows, columns=[*groups, "center", "inverse", "size", "falls"])

    kinds = ", ".join(f"{k} string" for k in keys)
    old = estimates.select(*groups, "center", "inverse", "size")
    return sums.select(*groups, "n", "mean", "spread").join(old, groups).mapInPandas(
        run, f"{kinds}, start int, center array<double>, inverse array<double>, size double, falls boolean"
    )


def steadied(
    n: int, mean: np.ndarray, spread: np.ndarray, common_mean: np.ndarray, common_spread: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Center, inverse covariance and log determinant from a core's `n` rows, leaning on those of all groups."""
    p = len(STATISTICS)
    center = (n * mean + COMMON[0] * common_mean) / (n + COMMON[0])
    matrix = np.zeros((p, p))
    matrix[np.tril_indices(p)] = (n * spread + COMMON[1] * common_spread) / (n + COMMON[1])
    matrix += np.tril(matrix, -1).T
    # The core of a normal sample spreads less than the whole; 0.6 makes up for that.
    matrix = matrix / 0.6 + np.diag(np.square(list(STATISTICS.values())))
    return center, np.linalg.inv(matrix).ravel(), float(np.linalg.slogdet(matrix)[1])


def robust_estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The minimum covariance determinant estimate of `v` for each group: `center` and `inverse`.

    From several starts, each step takes the CORE share of a group's rows that lie closest to
    the estimate and estimates anew from those, until no determinant falls. The start that ends
    with the smallest one wins. Estimates go to where the rows are, so no group is moved.
    """
    estimates = stored(_first_estimates(rows, keys).withColumn("size", F.lit(float("inf"))), "estimates")
    few = _are_few(estimates)
    while True:
        sums = stored(_core_sums(rows, estimates, keys, few), "sums")
        estimates = stored(_improved(sums, estimates, keys), "estimates")
        if estimates.where("falls").isEmpty():
            break
    best = F.min_by(F.struct("center", "inverse"), F.struct("size", "start")).alias("best")
    return stored(estimates.groupBy(*keys).agg(best).select(*keys, "best.*"), "estimates")


def _are_few(estimates: DataFrame) -> bool:
    return estimates.limit(FEW_ESTIMATES + 1).count() <= FEW_ESTIMATES


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics of each document (doc_id, text, lang, source) and whether it is kept.

    A document fails outright with under 50 words, or if over half of its words stand in
    three-word runs that come twice. For the others, the minimum covariance determinant gives
    the center and spread of their statistics in each language and source (see
    `robust_estimates`). Documents farther than CUTOFF from their group's center are rejected.
    All documents take part in each step; only sums leave the tasks.

    Null texts have no words. A null language or source is a group like any other; groups
    with few documents lean on the estimate over all. Repeated rows are judged alike. An
    empty table gives no rows. Columns: doc_id, text_id (hash of the text), the COUNTS,
    base_failed, distance (null if base_failed) and kept.
    """
    keys = ["lang", "source"]
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    vector = F.array(*(F.expr(s) for s in STATISTICS))
    found = stored(with_statistics(docs).withColumn("base_failed", failed).withColumn("v", F.when(~failed, vector)), "statistics")
    rows = found.where("v IS NOT NULL").select(*keys, "v")

    estimates = robust_estimates(rows, keys)
    judged = found.join(F.broadcast(estimates) if _are_few(estimates) else estimates, keys, "left").withColumn("distance", F.when(F.col("v").isNotNull(), _distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return judged.select("doc_id", "text_id", *keys, *COUNTS, "base_failed", "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts for all `documents`."""
    found = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
