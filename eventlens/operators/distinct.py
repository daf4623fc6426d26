"""Distinct visitors per window: exact, by bitmap position, running, and approximate.

Exact counts are Spark's two-level distinct aggregate: (window, id) pairs are deduplicated
map-side and shuffled on the pair, then counted per window, so a hot visitor or window
never funnels raw rows into one task.

Bitmap counts treat every visitor as its hashed bitmap position
(:func:`eventlens.functions.bitmap_offset`); the count is the number of distinct
positions, deterministic and never above the exact count. Stored bitmaps use Spark's
bitmap aggregates in 32768-bit chunks, so windows can be merged later with a bitwise OR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import running_sums


def distinct_per_window(df: DataFrame, window: str, value: str, name: str = "uv") -> DataFrame:
    """Exact number of distinct non-null ``value`` per ``window``."""
    return df.groupBy(window).agg(F.count_distinct(value).alias(name))


def bitmap_chunks(df: DataFrame, window: str, offset: str) -> DataFrame:
    """Per window, the set of offsets as bitmaps: window, chunk, bitmap.

    Chunk numbers and bit positions are those of Spark's bitmap functions over
    ``offset + 1`` (they take positive values).
    """
    pos = F.col(offset) + 1
    return df.groupBy(window, F.bitmap_bucket_number(pos).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(pos)).alias("bitmap")
    )


def bitmap_counts(chunks: DataFrame, group: Column | str, name: str = "uv") -> DataFrame:
    """Distinct offsets per ``group`` from stored chunks; chunks of a group are OR-ed."""
    g = F.col(group) if isinstance(group, str) else group
    merged = chunks.groupBy(g.alias("_g"), "chunk").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    out = merged.groupBy("_g").agg(F.sum(F.bitmap_count("bitmap")).alias(name))
    return out.withColumnRenamed("_g", group if isinstance(group, str) else "group")


def running_distinct(df: DataFrame, window: str, value: str, order: str, name: str = "uv") -> DataFrame:
    """For every row, the distinct ``value`` count of its window over rows at or before its ``order``.

    Rows sharing an order value get the same count. The first order value of each
    (window, value) pair is an increment; every row then takes the running sum of the
    increments of its window, computed with bucketed prefix sums so a hot window is split.
    """
    rows = df.select(F.col(window), F.col(value), F.col(order))
    firsts = rows.groupBy(window, value).agg(F.min(order).alias(order)).select(
        window, order, F.lit(1).cast("bigint").alias("_inc"), F.lit(0).alias("_kind")
    )
    probes = rows.select(window, order, F.lit(0).cast("bigint").alias("_inc"), F.lit(1).alias("_kind"))
    summed = running_sums(
        firsts.unionByName(probes),
        keys=[window],
        order=[order, "_kind"],
        values={name: F.col("_inc")},
    )
    return summed.where(F.col("_kind") == 1).select(order, window, name)
