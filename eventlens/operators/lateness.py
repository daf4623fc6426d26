"""Late rows of a table, judged the way a per-row event-time watermark would judge them.

A row's watermark is the largest event time among rows that arrived strictly before it,
minus the allowed delay. A row is late when the window holding it ends at or before that
watermark. So each window is closed by one row, the first that lifts the watermark to its end,
and later rows of the window are late. The closing rows are a table with a row per window, found
in one pass over times and order; with it every row is judged where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import DEFAULT_BUCKET_WIDTH, prior_max
from eventlens.operators.windows import duration_seconds, window_end
from eventlens.session import run_dir


def closed_windows(
    df: DataFrame,
    ts: str = "ts",
    order: str = "seq",
    size: str = "1 hour",
    delay: str = "10 seconds",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """(window_end, latest, closed_at) of each window: its largest time, and the order of the row that
    closes it (null while it is open).

    A row closes all windows before the one that holds its time less the delay.
    """
    timed = df.where(F.col(ts).isNotNull() & F.col(order).isNotNull()).select(ts, F.col(order).cast("bigint").alias("_order"))
    reached = F.col(ts) - F.make_dt_interval(secs=F.lit(duration_seconds(delay)))
    ends = timed.withColumn("window_end", window_end(ts, size)).withColumn("_reached", window_end(reached, size))
    found = ends.groupBy("window_end", "_reached").agg(F.max(ts).alias("latest"), F.min("_order").alias("_first"))
    own = F.struct("window_end", "latest", F.lit(None).cast("bigint").alias("_first"))
    other = F.struct(F.col("_reached").alias("window_end"), F.lit(None).cast("timestamp").alias("latest"), "_first")
    windows = found.select(F.inline(F.array(own, other))).groupBy("window_end").agg(F.max("latest").alias("latest"), F.min("_first").alias("_first"))
    # the least order among later windows, as a largest value among earlier ones
    turned = windows.select(
        "window_end", "latest", (-F.floor(F.unix_seconds("window_end") / duration_seconds(size))).alias("_place"),
        F.bitwise_not("_first").alias("_first"),
    )
    closed = prior_max(turned, "_place", "_first", "_closing", bucket_width)
    return closed.select("window_end", "latest", F.bitwise_not("_closing").alias("closed_at"))


def judge_lateness(
    df: DataFrame,
    ts: str = "ts",
    order: str = "seq",
    size: str = "1 hour",
    delay: str = "10 seconds",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    closed: DataFrame | None = None,
    untimed: bool = False,
) -> DataFrame:
    """Rows with a time, plus ``window_end`` and a boolean ``late``; with ``untimed`` also the rows
    without a time, which have neither.

    ``closed`` are the :func:`closed_windows`, if they are known. Otherwise they are written to the
    shared folder first: then their size is known, and the join with them moves no rows of ``df``
    unless they are too many to broadcast.
    """
    if closed is None:
        path = f"{run_dir(df.sparkSession, 'closed_windows')}/rows"
        closed_windows(df, ts, order, size, delay, bucket_width).write.parquet(path)
        closed = df.sparkSession.read.parquet(path)
    timed = F.col(ts).isNotNull()
    rows = df.where(F.when(timed, F.col(order).isNotNull()).otherwise(untimed))
    # window_end() drops rows without a time, so those get one until they have passed it
    rows = rows.withColumn("_end", window_end(F.coalesce(ts, F.timestamp_seconds(F.lit(0))), size))
    found = rows.join(closed.select(F.col("window_end").alias("_end"), "closed_at"), "_end", "left")
    late = F.when(timed, F.coalesce(F.col(order) > F.col("closed_at"), F.lit(False)))
    return found.select(*df.columns, F.when(timed, F.col("_end")).alias("window_end"), late.alias("late"))


def drop_late_rows(df: DataFrame, ts: str = "ts", order: str = "seq", size: str = "1 hour",
                   delay: str = "10 seconds") -> DataFrame:
    """Rows that are not late, with their ``window_end``."""
    return judge_lateness(df, ts, order, size, delay).where(~F.col("late")).drop("late")


def late_rows_per_window(df: DataFrame, ts: str = "ts", order: str = "seq", size: str = "1 hour",
                         delay: str = "10 seconds") -> DataFrame:
    """Per window: total_rows and late_rows."""
    judged = judge_lateness(df, ts, order, size, delay)
    return judged.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
    )
