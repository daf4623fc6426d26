import random
import re

import numpy as np
import pytest

from conftest import data_dir
from eventlens.llm.quality import CORE, CUTOFF, STATISTICS, document_quality, quality_verdicts, robust_estimates

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    found = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen, repeated = {}, set()
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated.update(range(i, i + 3))
    n = len(found)
    return (n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def rows(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()), key=str)


def test_outliers_are_judged_within_their_group(spark):
    rng = random.Random(9)
    prose = lambda size, n=120: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, size))) for _ in range(n))
    docs = [(i, prose(6), "en", "web") for i in range(400)] + [(1000 + i, prose(24), "de", "news") for i in range(400)]
    strange = [(2000, prose(24), "en", "web"), (2001, re.sub(" ", "### ", prose(6)), "en", "web"), (2002, prose(6).upper(), "de", "news")]
    odd = ["", None, " ", "a", "a b c " * 50, "a\nb\na\n\n\nb", "é日 " * 60, "x" * 99999, "a b c\r\na b c\nd", "a\n a\na"]
    docs += strange + [(3000 + i, t, None, None) for i, t in enumerate(odd)] + docs[:2] + [(None, prose(6), "en", "web")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS v", "2 AS n_words")
    found = quality_verdicts(table.repartition(4)).cache()
    assert rows(found) == sorted(((d[0], *counts(d[1])) for d in docs), key=str)
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept >= {d[0] for d in docs[:800]} and not kept & {2000, 2001, 2002, *range(3000, 3006)}
    assert quality_verdicts(table.limit(0)).count() == 0


def test_smallest_determinant(spark):
    """Two groups with a fifth of strange rows each, against the best of many random starts."""
    rng, p, floor = np.random.default_rng(4), len(STATISTICS), np.diag(np.square(list(STATISTICS.values())))
    groups = {}
    for name, shift in (("a", 0.0), ("b", 5.0)):
        usual = rng.normal(shift, 1, (800, p)) @ np.triu(rng.random((p, p)) + np.eye(p))
        groups[name] = np.concatenate([usual, rng.normal(40 + shift, 1, (200, p))])
    rows = spark.createDataFrame([(k, v.tolist()) for k, m in groups.items() for v in m], "lang string, v array<double>")
    found = {r.lang: (np.array(r.center), np.array(r.inverse).reshape(p, p)) for r in robust_estimates(rows, ["lang"]).collect()}
    distances = lambda m, center, inverse: np.einsum("ij,jk,ik->i", m - center, inverse, m - center)
    for name, m in groups.items():
        best = (np.inf,)
        for _ in range(30):
            core = m[rng.choice(len(m), p + 1, replace=False)]
            for _ in range(30):
                center, inverse = core.mean(0), np.linalg.inv(np.cov(core.T, ddof=0) / 0.6 + floor)
                core = m[np.argsort(distances(m, center, inverse))[: int(CORE * len(m))]]
            best = min(best, (-np.linalg.slogdet(inverse)[1], center, inverse), key=lambda b: b[0])
        expected, got = distances(m, *best[1:]), distances(m, *found[name])
        sure = abs(expected - CUTOFF) > 0.15 * CUTOFF
        assert ((got <= CUTOFF) == (expected <= CUTOFF))[sure].all() and sure.mean() > 0.98
        assert (got[800:] > CUTOFF).all() and (got[:800] <= CUTOFF).mean() > 0.98


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_of_a_corpus(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    assert rows(document_quality(spark, data_dir(scale))) == sorted(((d.doc_id, *counts(d.text)) for d in docs), key=str)
    labels = spark.read.parquet(f"{data_dir(scale)}/labels.parquet")
    judged = document_quality(spark, data_dir(scale)).where("NOT base_failed").join(labels, "doc_id")
    assert judged.where("quality = 1 AND NOT kept").count() == 0
