"""A manifest that proves which documents a dataset holds: hash trees over their rows.

Each document is a leaf. The leaves of a group, in order, are hashed two by two until one node
is left, and the groups' nodes likewise give the dataset's root. A document's proof lists the
nodes beside its way up: with them anybody who knows the root can check the document alone.

A tree is built in blocks of 256 neighbouring nodes, so no task holds more of it than that at once. The
digits of a node's place are grouped away one after the other, and each group nests the nodes
below it in one struct. What is left of a block is a node of the next, much smaller level of
blocks. On the way back each block meets its own proof in one more grouping, and is unfolded and
exploded to its leaves with theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

#: Binary digits of a node's place inside its block.
DIGITS = 8
#: Leaves that are put in order together, about.
RUN = 1 << 12

_STEP = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it, or '-' for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` and the nodes of its `proof` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all nodes of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, at, hash, item) with their place in the tree, from 0, and the tree's size."""
    low, high, n = leaves.agg(F.min("at"), F.max("at"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0)) * RUN // max(n, 1))
    leaves = leaves.withColumn("at", F.coalesce("at", F.lit((low or 0) - 1)))
    runs = leaves.withColumn("run", F.expr(f"(at - pmod(at, {width}L)) div {width}L"))
    counts = runs.groupBy("tree", "run").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "run", before.alias("before"), F.sum("n").over(tree).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "run").orderBy("at", "hash"))
    return runs.join(counts, ["tree", "run"]).select("tree", (F.col("before") + inside - 1).alias("place"), "size", "hash", "item")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (tree, place, size, hash, item): (tree, block, size, hash, below)."""
    rows = nodes.select("tree", F.shiftright("place", DIGITS).alias("block"), "size", "place", "hash", F.col("item").alias("below"))
    rows = rows.repartition("tree", "block")
    for digit in range(DIGITS):
        node = F.struct(F.shiftright("place", digit).alias("at"), "hash", "below")
        rows = rows.withColumn("node", node).groupBy("tree", "block", "size", F.shiftright("place", digit + 1).alias("up"))
        rows = rows.agg(F.sort_array(F.collect_list("node")).alias("below"))
        joined = F.when(F.col("size") > 1 << digit, F.sha2(F.array_join("below.hash", ""), 256)).otherwise(F.col("below")[0]["hash"])
        rows = rows.select("tree", "block", "size", F.shiftleft("up", digit + 1).alias("place"), joined.alias("hash"), "below")
    return rows.drop("place")


def _unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of all blocks with their proofs, given those of the blocks (tree, block, proof, subroot, root)."""
    both = blocks.drop("hash").unionByName(above, allowMissingColumns=True)
    rows = both.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "below", "proof", "subroot", "root")])
    rows = rows.withColumn("nodes", F.array(F.struct("below", "proof")))

    def children(several: Column) -> Callable[[Column], Column]:
        """From a node to the nodes right below it, each with its proof."""

        def unfold(node: Column) -> Column:
            hashes = node["below"]["hash"]

            def child(one: Column) -> Column:
                second = one["at"] % 2 == 1
                step = F.struct(
                    F.when(second, hashes[0]).otherwise("").alias("left"),
                    F.when(second | (F.size(hashes) < 2), "").otherwise(F.element_at(hashes, -1)).alias("right"),
                )
                proof = F.when(several, F.concat(F.array(step), node["proof"])).otherwise(node["proof"])
                return F.struct(one["below"].alias("below"), proof.alias("proof"), one["hash"].alias("hash"), one["at"].alias("place"))

            return F.transform(node["below"], child)

        return unfold

    for digit in reversed(range(DIGITS)):
        rows = rows.withColumn("nodes", F.flatten(F.transform("nodes", children(F.col("size") > 1 << digit))))
    rows = rows.select("tree", "subroot", "root", F.explode("nodes").alias("node"))
    return rows.select("tree", "subroot", "root", "node.place", "node.hash", "node.proof", F.col("node.below").alias("item"))


def _proven(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, place, hash, item, proof, subroot, root) of all nodes (tree, place, size, hash, item); `top`
    adds proof, subroot and root to the last node (hash) of each tree."""
    blocks = stored(_rolled_up(nodes), "manifest_blocks")
    up = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << DIGITS)).alias("size"), "hash")
    if (up.agg(F.max("size")).first()[0] or 0) > 1:
        above = _proven(up.withColumn("item", F.lit(None).cast("string")), top).drop("item")
    else:
        above = top(up)
    return _unfolded(blocks, above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root"))


def _one_tree_of(last: DataFrame) -> DataFrame:
    """The roots of all trees (tree, place, hash), in order of their names, as leaves of one tree."""
    order = Window.partitionBy(F.lit(0)).orderBy("tree")
    named = last.select(F.lit("").alias("tree"), F.row_number().over(order).cast("long").alias("place"), "hash", F.col("tree").alias("item"))
    named = named.select("tree", F.col("place") - 1, F.lit(last.count()).cast("long"), "hash", "item").toDF("tree", "place", "size", "hash", "item")
    whole = lambda node: node.select("tree", "place", F.array().cast(_STEP).alias("proof"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    found = _proven(named, whole)
    return found.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("hash").alias("subroot"), "root")


def prove(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
    order: str = "doc_id", keep: Sequence[str] = (),
) -> DataFrame:
    """The hash tree's view of each document: `order`, the columns to `keep`, leaf, subroot (of its
    group), root (of the dataset) and proof (steps from the leaf to the root: left, right, at most one of them filled).

    The leaf covers the given `columns`. A group is all rows with one value of `group`, in the order
    of the integer `order`; the groups follow each other as bytes, null first. There should be far
    fewer groups than documents, as with languages. Nulls are told from empty texts. Rows without an `order` come first, and rows that share one follow by
    their digests, so equal rows have proofs that fit either. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.col(order).alias("id"), F.struct(F.lit(0).alias("none"), *[F.col(c) for c in keep]).alias("kept"))
    leaves = docs.select(tree.alias("tree"), F.col(order).cast("long").alias("at"), row_digest(*[F.col(c) for c in columns]).alias("hash"), item.alias("item"))
    found = _proven(_placed(stored(leaves, "manifest_leaves")), _one_tree_of)
    kept = [F.col("item")["kept"][c].alias(c) for c in keep]
    return found.select(F.col("item")["id"].alias(order), *kept, F.col("hash").alias("leaf"), "subroot", "root", "proof")
