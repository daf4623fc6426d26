import random
import re

import numpy as np
import pytest

from conftest import data_dir
from eventlens.llm.near_duplicates import document_groups, missing_links, near_duplicates, sketch
from eventlens.llm.tables import components


def shingles(text, size):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def expected(docs, size, percent=80):
    sets = [shingles(t, size) for _, t in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        shared = {}
        for x in s:
            for j in holders.setdefault(x, []):
                shared[j] = shared.get(j, 0) + 1
            holders[x].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)), key=lambda k: (docs[k][0] is None, docs[k][0]))
                group[b] = a
    return sorted(((d, len(s), docs[root(i)][0], docs[root(i)][0] == d) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for size, share in ((5, 4), (400, 320), (3000, 1500)):
        sets = []
        for _ in range(40):
            common, a, b = rng.integers(1, 1 << 62, share, np.uint64), *rng.integers(1, 1 << 62, (2, size - share), np.uint64)
            sets += [common, a, common, b]
        found = sketch(np.concatenate(sets), np.repeat(np.arange(80), size), 80)
        assert abs(np.mean(found[::2] == found[1::2]) - share / (2 * size - share)) < 0.04


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 3), (3, 200), (200, 1), (5, 5), (7, 8), (8, 7)] + [(999, k) for k in range(500, 700)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 41)}, 100: 1, 3: 1, 200: 1, 1: 1, 7: 7, 8: 7, 999: 500, **{k: 500 for k in range(500, 700)}}


def test_groups_of_copies_and_chains(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(200)]
    edit = lambda w, n: [word() if i in set(rng.sample(range(len(w)), n)) else x for i, x in enumerate(w)]
    docs = [" ".join(edit(base, rng.choice([0, 3, 5, 9]))) for _ in range(150)] + [" ".join(base)] * 60
    chain = base[::-1]
    for _ in range(12):
        chain = edit(chain, 4)
        docs.append("\t".join(chain).upper())
    docs += ["", None, " \n", "one", "ONE ", "one two three", "one two", "é É", "é É", "long " * 9000, "long " * 8000]
    rng.shuffle(docs)
    docs = [(3 * i + 1, t) for i, t in enumerate(docs)]
    docs += docs[5:8]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS component", "'x' AS first").repartition(6)
    for size in (4, 5):
        assert rows(near_duplicates(table, size)) == expected(docs, size)


def test_rows_without_ids(spark):
    docs = [(None, "a b c d e f g"), (9, "a b c d e f g"), (None, "alone here"), (None, None)]
    found = rows(near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 4))
    assert found == sorted([(None, 4, 9, False), (9, 4, 9, True), (None, 1, None, True), (None, 0, None, True)], key=str)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_groups_of_a_corpus(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    assert rows(document_groups(spark, data_dir(scale))) == expected([tuple(d) for d in docs], 4)


@pytest.mark.parametrize("block_bytes, most", [(1 << 22, 201), (10_000, 3000)])
def test_many_alike_documents_around_an_unlike_one(spark, block_bytes, most):
    """Two families of documents that met at one document like neither: few links join each family."""
    body = [" ".join(f"{name}{i}" for i in range(60)) for name in "xy"]
    rows = [(i, f"{body[i % 2]} own{i}") for i in range(1, 201)] + [(0, "unlike both families")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = texts.where("doc_id > 0").selectExpr("doc_id AS a", "0L AS b")
    groups = spark.createDataFrame([], "id long, component long")
    links = missing_links(pairs, groups, texts, 5, 80, block_bytes)
    assert links.count() < most
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 2 - i % 2 for i in range(1, 201)}
