"""Ranking inside windows: views descending, then the key ascending.

``row_number() <= n`` lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
so each task sends at most ``n`` rows per window, however many keys a window has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_seconds, each_window

def rank_in_window(df: DataFrame, window: str, key: str, views: str, name: str = "rnk") -> DataFrame:
    """Add the 1-based position of each key in its window (no gaps, ties by key)."""
    order = Window.partitionBy(window).orderBy(F.col(views).desc(), F.col(key).asc())
    return df.withColumn(name, F.row_number().over(order))


def top_n_per_window(df: DataFrame, window: str, key: str, views: str, n: int, name: str = "rnk") -> DataFrame:
    """The first ``n`` keys of each window by :func:`rank_in_window`, fewer if it has fewer."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return rank_in_window(df, window, key, views, name).where(F.col(name) <= n)


def top_n_sliding(runs: DataFrame, key: str, views: str, n: int, size: str, slide: str) -> DataFrame:
    """The first ``n`` keys of each sliding window: window_end_ms, rnk, key, views.

    ``runs`` are :func:`~eventlens.operators.windows.sliding_runs`. Two blocks of windows, whose length
    is a power of two, cover each run. A key that ``n`` others beat in a whole block is not among the
    first ``n`` of any of its windows, so blocks are ranked first, and only their first ``n`` keys are
    spread over windows. That leaves a number of rows that depends on the windows, not on the traffic.
    """
    slide_s = duration_seconds(slide)
    first, last, length = F.col("first_start"), F.col("last_start"), F.col("_length")
    windows = (last - first) / slide_s + 1
    # the largest power of two that is not above the number of windows, in seconds
    sized = runs.withColumn("_length", (F.pow(F.lit(2), F.length(F.bin(windows.cast("bigint"))) - 1) * slide_s).cast("bigint"))
    # the second block overlaps the first; it stands only for the windows that the first one leaves
    blocks = F.array(
        F.struct(first.alias("block"), first.alias("lo"), (first + length - slide_s).alias("hi")),
        F.struct((last - length + slide_s).alias("block"), (first + length).alias("lo"), last.alias("hi")),
    )
    parts = sized.select(key, views, "_length", F.explode(blocks).alias("_part")).where("_part.lo <= _part.hi")
    parts = parts.select(key, views, "_part.lo", "_part.hi", F.struct("_length", "_part.block").alias("_block"))
    kept = top_n_per_window(parts, "_block", key, views, n, "_rank")
    spread = kept.select(key, views, F.explode(each_window("lo", "hi", slide)).alias("_start"))
    ended = spread.select(((F.col("_start") + duration_seconds(size)) * 1000).alias("window_end_ms"), key, views)
    return top_n_per_window(ended, "window_end_ms", key, views, n).select("window_end_ms", "rnk", key, views)
