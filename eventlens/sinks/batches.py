"""Fixed-size batch delivery that survives across runs.

A run delivers every complete batch of ``n`` records (per lane) and keeps the incomplete
remainder, together with the next batch number of each lane, for the next run. Each run is
stored under its own run number and overwrites only that, so repeating a run is safe.

Layout under ``state_dir``: ``run=<r>/pending`` (held records) and ``run=<r>/next``
(lane, next batch_no). Batches go to ``out_dir/run=<r>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlens.operators.ordered import fixed_size_batches
from eventlens.session import shared_dir

_ALL = "_all"


def read_pending(spark: SparkSession, state_dir: str, run: int) -> tuple[DataFrame | None, DataFrame | None]:
    """Held records and next batch numbers left by the latest run up to ``run`` (None, None if
    there is none). A run that left only one of the two is an error, not a fresh start."""
    try:
        runs = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(state_dir)
        names = runs.select(F.regexp_extract("path", r"/run=(\d+)/(pending|next)/", 1).alias("run")).where("run <> ''")
        latest = names.where(F.col("run").cast("int") <= run).agg(F.max(F.col("run").cast("int"))).first()[0]
    except AnalysisException:
        return None, None
    if latest is None:
        return None, None
    return spark.read.parquet(f"{state_dir}/run={latest}/pending"), spark.read.parquet(f"{state_dir}/run={latest}/next")


def deliver_batches(
    spark: SparkSession,
    records: DataFrame,
    n: int,
    out_dir: str,
    state_dir: str,
    run: int,
    item_cols: Sequence[str] = ("seq", "name", "value"),
    lane: str | None = None,
    order: str = "seq",
) -> DataFrame:
    """Deliver ``records`` plus the remainder of the latest earlier run; returns this run's batches."""
    lane_col = lane or _ALL
    cols = [lane_col, *item_cols] if lane else list(item_cols)
    new = records.select(*cols) if lane else records.select(*item_cols).withColumn(_ALL, F.lit(0))
    pending, nxt = read_pending(spark, state_dir, run - 1)
    todo = new if pending is None else new.unionByName(pending)
    cut = fixed_size_batches(todo, n, order, item_cols, lane=lane_col, keep_remainder=True)
    if nxt is not None:
        cut = (
            cut.join(nxt, on=lane_col, how="left")
            .withColumn("batch_no", F.col("batch_no") + F.coalesce(F.col("_base"), F.lit(0)))
            .drop("_base")
        )
    # written three times below: materialise once in the shared checkpoint folder
    shared_dir(spark)
    cut = cut.checkpoint()
    done = cut.where("complete").drop("complete")
    done.write.mode("overwrite").parquet(f"{out_dir}/run={run}")
    held = cut.where(~F.col("complete")).select(lane_col, F.explode("items").alias("_i")).select(
        lane_col, *[F.col(f"_i.{c}").alias(c) for c in item_cols]
    )
    held.write.mode("overwrite").parquet(f"{state_dir}/run={run}/pending")
    counts = done.groupBy(lane_col).agg((F.max("batch_no") + 1).alias("_base"))
    if nxt is not None:
        counts = counts.unionByName(nxt).groupBy(lane_col).agg(F.max("_base").alias("_base"))
    counts.write.mode("overwrite").parquet(f"{state_dir}/run={run}/next")
    result = spark.read.parquet(f"{out_dir}/run={run}")
    return result if lane else result.drop(_ALL)
