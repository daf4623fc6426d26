"""Cutting out repeated strings, compared with a search for each string in every text."""

import hashlib
import random
from collections import Counter

import pytest

from conftest import data_dir
from eventlens.llm import suffixes


def brute_force(texts, size):
    """(kept, n_bytes, n_removed, n_spans) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    result = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return result


def random_texts(seed):
    """Made-up texts that share passages of many lengths, some shorter than is looked for."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    passages = [letters(rng.randrange(15, 90)) for _ in range(12)]
    texts = [
        "".join(rng.choice(passages) if rng.random() < 0.4 else letters(rng.randrange(1, 60)) for _ in range(rng.randrange(8)))
        for _ in range(60)
    ]
    return [*texts, None, "", "x" * 300, "ab" * 100, texts[0], texts[0], letters(30000) + passages[0]]


@pytest.mark.parametrize("size, bucket", [(21, 40), (40, 4_000_000)])
def test_equals_brute_force(spark, size, bucket, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 500)
    monkeypatch.setattr(suffixes, "BUCKET", bucket)
    monkeypatch.setattr(suffixes, "_buckets", lambda suffixes: 8)
    texts = random_texts(size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in suffixes.cut_repeated_strings(docs, size).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts, size)):
        row = found[i]
        assert (bytes(row["kept"]), row["n_bytes"], row["n_removed"], row["n_spans"]) == expected


def test_every_distance_is_in_the_covers():
    for period, cover in suffixes.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_rows(spark):
    text = "passage that stands here twice. " * 20
    rows = [(None, text, 1, "a"), (7, text, 2, "b"), (7, "short", 3, "c"), (7, None, 4, None), (8, "", 5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts int, _id string")
    found = sorted(suffixes.cut_repeated_strings(docs).collect(), key=lambda r: r["starts"])
    assert found[0].asDict() == {
        "doc_id": None, "starts": 1, "_id": "a", "kept": b"", "n_bytes": 640, "n_removed": 640, "n_spans": 1,
    }
    assert [r["n_removed"] for r in found] == [640, 640, 0, 0, 0]
    assert [bytes(r["kept"]) for r in found[2:]] == [b"short", b"", b""]
    assert suffixes.cut_repeated_strings(docs.limit(0)).count() == 0


def test_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force([r["text"] for r in docs], 400)
    expected = {r["doc_id"]: (n, gone, spans, hashlib.sha256(kept).hexdigest()) for r, (kept, n, gone, spans) in zip(docs, expected)}
    found = suffixes.documents_without_repeated_strings(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
