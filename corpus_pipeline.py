"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and judges all documents that the one before it kept.
Its result is written as Parquet and read again, so a lost executor costs one stage at most.

A null text is an empty one: it fails the quality rules. Rows are judged by their own texts, also
if they share a doc_id or have none, and repeated rows count as copies. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import near_duplicates, packing, quality, repeats, toxicity
from eventlens.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    rejected = quality.quality_verdicts(docs).where("NOT kept").select("doc_id", "text_id").distinct()
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"]) == rejected["text_id"])
    return docs.join(rejected, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are toxic by the labelled examples in `folder`."""
    labelled = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = toxicity.learn(labelled, spark.read.parquet(f"{folder}/labels.parquet"))
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")  # a text's score is the same in every row
    toxic = toxicity.toxicity(texts, index).where("predicted = 1").select(F.col("doc_id").alias("text_id")).distinct()
    return docs.join(toxic, F.xxhash64(docs["text"]) == toxic["text_id"], "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    # Rows without an id get one from their texts, below all others', so that they can be told apart.
    nameless = docs.where("doc_id IS NULL").dropDuplicates(["text"])
    own = (F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(-1 << 63)).alias("doc_id")
    named = docs.where("doc_id IS NOT NULL")
    judged = named.select(F.col("doc_id").cast("long"), "text").unionByName(nameless.select(own, "text"))
    copies = near_duplicates.near_duplicates(judged).where("NOT kept").select(F.col("doc_id").alias("copy"))
    kept = [rows.join(copies, key == copies["copy"], "left_anti") for rows, key in ((named, named["doc_id"]), (nameless, own))]
    return kept[0].unionByName(kept[1])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    left = repeats.remove_repeats(docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the tokens of all documents out to sequences of 2048."""
    return packing.pack(docs, packing.word_tokenizer(), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
