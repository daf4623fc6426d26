import random

import numpy as np
import pytest

from conftest import data_dir
from eventlens.llm.toxicity import NEIGHBOURS, document_toxicity, feature_counts, features, learn, toxicity


@pytest.fixture(scope="module")
def index(spark):
    """Learned from texts made up for the test, in which "blarg" and "zonk..." count as toxic."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        text = ["".join(rng.choices("aeioust", k=6)) for _ in range(rng.randint(5, 60))]
        text[2:2] = rng.sample(["blarg", "zonker", "zonkify", "Blarg!"], rng.randint(1, 3)) if toxic else []
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (1, None), (5000, 1)], "doc_id long, toxic int"))
    return learn(docs.select("doc_id", "text"), labels)


def test_neighbours_are_exact(index):
    rng = np.random.default_rng(8)
    vectors = np.zeros((len(index.features), len(index.ids)))
    lists = np.repeat(np.arange(len(index.features)), np.diff(index.parts[index.lists]))
    vectors[lists, index.examples] = index.values
    assert np.allclose(np.linalg.norm(vectors, axis=0), 1)
    common = np.argsort(-np.count_nonzero(vectors, axis=1))[:200]
    for n in [1, 2, 3, 30, 150] * 20:
        places = np.sort(rng.choice(common, n, replace=False))
        values = rng.random(len(places)) ** 4
        values /= np.linalg.norm(values)
        ((near, cosines),) = index.nearest([(places, values)])
        every = values @ vectors[places]
        assert np.allclose(np.sort(cosines)[::-1], np.sort(every[every > 0])[::-1][:NEIGHBOURS])
        assert np.allclose(every[near], cosines)


def test_scores_and_evidence(spark, index):
    texts = ["what a BLARG", "plain words only", None, "", "x " * 90000, "the zonkers came", "what a BLARG"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "blarg")], "doc_id long, text string").selectExpr("*", "1 AS score")
    rows = toxicity(docs, index).collect()
    assert [r.predicted for r in rows] == [1, 0, 0, 0, 0, 1, 1, 1]
    assert all(0 <= r.score <= 1 for r in rows)
    assert len(rows[0].evidence) == NEIGHBOURS and all(e.doc_id % 5 == 0 for e in rows[0].evidence)
    assert toxicity(docs.limit(0), index).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    index = learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity(docs, index).first().predicted == 0


def test_counts_of_features_move_no_texts(spark):
    # made-up texts: one that comes twice, some without words, labels or ids, and a label without a text
    rows = [(1, "a b"), (2, "b c c"), (2, "b c c"), (3, None), (4, ""), (5, "a d"), (6, "a c"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (6, 1), (7, 1)], "doc_id long, toxic int")
    name = lambda text: features(spark.createDataFrame([(0, text)], "doc_id long, text string")).first().features[0]
    a, c, d, absent = map(name, ["a", "c", "d", "e"])
    found = feature_counts(docs, labels, np.sort([a, c, d, absent]))
    assert {r.feature: (r.n, r.n_toxic) for r in found.collect()} == {a: (2, 2), c: (3, 1)}
    assert feature_counts(docs, labels, np.array([], np.int64)).count() == 0
    # texts become lists of features below the join, not after it
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("listed(doc_id")


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder).cache()
    assert found.where("size(evidence) = 0").count() < 0.01 * found.count()
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    right = [r.toxic == r.predicted for r in rows]
    found = [r.predicted for r in rows if r.toxic]
    assert np.mean(right) > 0.97 and np.mean(found) > 0.9
