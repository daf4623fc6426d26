"""Importance resampling, compared with the same sums in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from conftest import data_dir
from eventlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    found = WORD.findall(lower)
    return [zlib.crc32(x.encode()) % 10000 for x in [*found, *map(" ".join, zip(found, found[1:]))]]


def brute_force(docs, target, percent=25, min_words=20, seed=7):
    corpus, aimed = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text))
    for text in target:
        aimed.update(features(text))
    S, T = corpus.total(), aimed.total()
    gain = lambda b: math.floor(1000 * math.log((aimed[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000))))
    rows, able = {}, []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        if (len(found) + 1) // 2 >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        rows[doc_id][4] = rank
    return rows


def collected(df):
    rows = df.select("doc_id", "n_features", "weight", "score", "rank").collect()
    found = {r["doc_id"]: list(r) for r in rows}
    assert len(found) == len(rows)
    return found


def test_documents(spark):
    folder = data_dir("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    found = collected(importance.resampled_documents(spark, folder))
    assert found == brute_force(docs, target)
    assert sum(r[4] is not None for r in found.values()) > 100


def test_lines_and_odd_words(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_BYTES", 300)
    texts = [
        "One two\nthree\n\n four", "one two\nthree", "one two\nthree", "É été ÉTÉ\r\nété_x9", "", None, "\n\n", "...", "word" * 40 + " a\n" + "b" * 65,
        "a b\n" * 500, "a b", "end", "of text", "数据 数据\n数据",
    ]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    target = ["One two three", "été", None]
    found = collected(importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 50, 2))
    assert found == brute_force(docs, target, 50, 2)


def test_odd_rows(spark):
    rows = [(None, "a b c", 1), (5, "a b c", 2), (5, "a b c", 3), (6, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = importance.resample(docs, docs.select("text"), 100, 1).collect()
    assert sorted((r["doc_id"] or 0, r["n_features"], r["rank"] or 0) for r in found) == [(0, 5, 0), (5, 5, 1), (5, 5, 2), (6, 0, 0)]
    assert importance.resample(docs.limit(0), docs.select("text")).count() == 0
    assert importance.resample(docs, docs.limit(0).select("text")).count() == 4
