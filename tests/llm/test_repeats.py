import hashlib
import random
import re

import pytest

from conftest import data_dir
from eventlens.llm.repeats import documents_without_repeats, remove_repeats

WORD = r"[^\x20\x09-\x0D]+"


def expected(docs, size):
    """(doc_id, words, removed, text left) by looking every window up in a dictionary."""
    texts = [re.findall(WORD, t or "") for _, t in docs]
    first = {}
    for (doc_id, _), found in zip(docs, texts):
        for i in range(len(found) - size + 1):
            window = tuple(found[i : i + size])
            if doc_id is not None:
                first[window] = min(doc_id, first.get(window, doc_id))
    rows = []
    for (doc_id, _), found in zip(docs, texts):
        gone = set()
        for i in range(len(found) - size + 1):
            if doc_id is not None and first[tuple(found[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        left = " ".join(w for i, w in enumerate(found) if i not in gone)
        rows.append((doc_id, len(found), len(gone), left))
    return sorted(rows, key=str)


def rows(df):
    return sorted(map(tuple, df.select("doc_id", "n_words", "n_removed", "text").collect()), key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "cc", "ddd"]) if rng.random() < 0.3 else "".join(rng.choices("efgh", k=5))
    passages = [[word() for _ in range(n)] for n in (7, 8, 9, 12, 20, 60)]
    texts = ["", None, " \n ", "one", "x " * 40, "x " * 60, "y x " * 9]
    for _ in range(300):
        parts = [w for _ in range(rng.randint(0, 4)) for w in rng.choice([rng.choice(passages), [word() for _ in range(rng.randint(1, 15))]])]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", " "]) for w in parts))
    texts += [texts[20]] * 50
    rng.shuffle(texts)
    found = [(2 * i, t) for i, t in enumerate(texts)]
    return found + found[3:6] + [(8, " ".join(passages[5])), (None, " ".join(passages[5]))]


@pytest.mark.parametrize("size", [1, 8, 12])
def test_words_left(spark, docs, size):
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS n_words").repartition(5)
    assert rows(remove_repeats(table, size, keep_layout=False)) == expected(docs, size)


def test_layout_is_kept(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("text", "doc_id", "doc_id AS prefix")
    found = remove_repeats(table, 8)
    assert found.columns == ["text", "doc_id", "prefix", "n_words", "n_removed"]
    found = rows(found)
    joined = sorted(((i, n, k, " ".join(re.findall(WORD, t or ""))) for i, n, k, t in found), key=str)
    assert joined == expected(docs, 8)
    texts = {(i, t) for i, t in docs}
    assert all((i, t) in texts for i, _, removed, t in found if not removed)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeats_of_a_corpus(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    found = sorted(map(tuple, documents_without_repeats(spark, data_dir(scale)).collect()), key=str)
    assert found == sorted(((i, n, k, hashlib.sha256(t.encode()).hexdigest()) for i, n, k, t in expected(docs, 50)), key=str)
