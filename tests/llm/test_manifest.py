"""Hash trees, compared with the same trees built from lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """(root, proof of each node) of a list of digests."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            beside = i ^ 1
            for leaf in own[i]:
                proofs[leaf].append(nodes[beside] if beside < len(nodes) else "")
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        own = [sum(own[i : i + 2], []) for i in range(0, len(own), 2)]
    return nodes[0], proofs


def brute_force(rows):
    """{doc_id: (leaf, subroot, root, proof)} of rows (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append((row[0], digest("".join(map(encoded, row)))))
    trees = [(leaves, *tree([leaf for _, leaf in leaves])) for leaves in groups.values()]
    root, upper = tree([subroot for _, subroot, _ in trees])
    return {
        doc_id: (leaf, subroot, root, "".join(proof + above))
        for (leaves, subroot, proofs), above in zip(trees, upper)
        for (doc_id, leaf), proof in zip(leaves, proofs)
    }


@pytest.mark.parametrize("digits", [2, 8])
def test_equals_trees_of_lists(spark, digits, monkeypatch):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "RUN", 7)
    sizes = {"en": 77, "de": 16, "fr": 17, "": 1, None: 3, "Ü": 5, "zh": 4}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 37 % 1009 - 50, None if i % 5 == 0 else f"s{i}", lang, None if i % 7 == 0 else i, "" if i % 3 else "é") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3)
    found = manifest.prove(docs, keep=["n_chars"]).withColumns({
        "nodes": F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), ""),
        "digest": manifest.proof_digest(F.col("proof")),
        "folded": manifest.folded_root(F.col("leaf"), F.col("proof")),
        "forged": manifest.folded_root(F.sha2(F.lit("another"), 256), F.col("proof")),
    }).collect()
    expected = brute_force(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["nodes"]) for r in found} == expected
    assert {r["doc_id"]: r["n_chars"] for r in found} == {r[0]: r[3] for r in rows}
    assert all(r["digest"] == digest(r["nodes"]) and r["folded"] == r["root"] != r["forged"] for r in found)


def test_odd_rows(spark):
    rows = [(None, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "a", "en", 1, "x"), (3, "b", "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("tree", F.lit("extra")).withColumn("size", F.lit(5))
    found = manifest.prove(docs, keep=["tree", "size"]).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 3, 3, 3]
    assert all(r["folded"] == r["root"] and r["tree"] == "extra" and r["size"] == 5 for r in found)
    assert manifest.prove(docs.limit(0)).count() == 0
    alone = manifest.prove(docs.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []
