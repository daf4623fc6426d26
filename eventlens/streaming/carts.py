"""A current list of abandoned carts: cart steps without a purchase soon after.

Purchases are kept as their first and last time per visitor and slot of time. With slots as long
as the allowed wait, one look at a cart step's own slot and the next tells whether it was answered,
however many purchases there are. A micro-batch judges its own cart steps, and earlier ones
only where it brings a purchase that may answer them, so rows may arrive in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import ascii_case_equals
from eventlens.operators.windows import duration_seconds
from eventlens.streaming.ordered import Carry, read_versions

STEP = "seq LONG, user_id LONG, product_id LONG, ts TIMESTAMP"


def _steps(out: str) -> Carry:
    return Carry(f"{out}/steps", ["seq"], f"{STEP}, answered BOOLEAN")


def start_abandoned_carts(
    events: DataFrame, out: str, checkpoint: str, wait: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the tables that :func:`abandoned_carts` reads up to date with a stream of behaviour records."""
    steps, length = _steps(out), duration_seconds(wait)

    def slot(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(length * 1_000_000))

    def write(batch: DataFrame, number: int) -> None:
        spark, known = batch.sparkSession, batch.where("user_id IS NOT NULL AND ts IS NOT NULL")
        batch.agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(f"{out}/latest/batch={number}")
        bought = known.where(ascii_case_equals("behavior", "B")).groupBy("user_id", slot(F.col("ts")).alias("slot"))
        bought.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).write.mode("overwrite").parquet(f"{out}/purchases/batch={number}")

        new = spark.read.parquet(f"{out}/purchases/batch={number}")
        near = new.select("user_id", F.explode(F.array("slot", F.col("slot") - 1)).alias("slot")).distinct()
        opened = steps.before(spark, number).where("NOT answered").drop("answered").withColumn("slot", slot(F.col("ts")))
        carted = known.where(ascii_case_equals("behavior", "C")).select("seq", "user_id", "product_id", "ts", slot(F.col("ts")).alias("slot"))
        judged = carted.unionByName(opened.join(near, ["user_id", "slot"], "left_semi")).dropDuplicates(["seq"])

        slots = read_versions(spark, f"{out}/purchases", "user_id LONG, slot LONG, first TIMESTAMP, last TIMESTAMP", number + 1)
        slots = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        after = slots.select("user_id", (F.col("slot") - 1).alias("slot"), F.col("first").alias("next"))
        judged = judged.join(slots, ["user_id", "slot"], "left").join(after, ["user_id", "slot"], "left")
        soon = (F.col("last") > F.col("ts")) | (F.col("next") <= F.col("ts") + F.make_dt_interval(secs=F.lit(length)))
        steps.after(judged.select("seq", "user_id", "product_id", "ts", F.coalesce(soon, F.lit(False)).alias("answered")), number)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def abandoned_carts(spark: SparkSession, out: str, wait: str = "1 hour") -> DataFrame:
    """Cart steps that no purchase of the visitor followed within ``wait``, of those whose time is up."""
    latest = read_versions(spark, f"{out}/latest", "latest TIMESTAMP").agg(F.max("latest")).first()[0]
    due = F.col("ts") + F.make_dt_interval(secs=F.lit(duration_seconds(wait))) <= F.lit(latest).cast("timestamp")
    return _steps(out).log.read(spark).where(due & ~F.col("answered")).select("seq", "user_id", "product_id", "ts")
