"""Event-time windows: epoch-aligned, half-open ``[start, end)``.

Sliding windows multiply every row by ``size / slide`` (120 for 10 minutes every 5
seconds). So rows are counted per pane, a tumbling slot of ``gcd(size, slide)``, and pane counts
become runs of windows with the same count. A run is spread over its windows only where a row for
each window is the result. Streams count panes, and make windows of those that are closed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}


def duration_seconds(text: str) -> int:
    """Whole seconds of a duration such as ``"10 minutes"`` or ``"1 hour"``."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", text)
    if not m:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def _seconds_text(seconds: int) -> str:
    return f"{seconds} seconds"


def window_end(ts: Column | str, size: str = "1 hour") -> Column:
    """End of the tumbling window of length ``size`` that holds ``ts``."""
    return F.window(ts, size).end


def tumbling_counts(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: str = "1 hour",
    count_name: str = "cnt",
) -> DataFrame:
    """Rows per (tumbling window, keys): window_end, keys, count."""
    return (
        df.groupBy(F.window(ts, size).end.alias("window_end"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def pane_length(size: str, slide: str) -> int:
    """Seconds of the tumbling slots that windows of ``size`` every ``slide`` are made of."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if slide_s > size_s:
        raise ValueError("the slide must not be longer than the window")
    return math.gcd(size_s, slide_s)


def pane_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str) -> DataFrame:
    """Rows per (pane, keys): pane (its start), keys, pane_cnt. The partial aggregate combines
    map-side, so a hot key leaves each task as at most one row per pane."""
    pane = _seconds_text(pane_length(size, slide))
    return df.groupBy(F.window(ts, pane).start.alias("pane"), *keys).agg(F.count(F.lit(1)).alias("pane_cnt"))


def sliding_runs(
    panes: DataFrame, keys: Sequence[str], size: str, slide: str, count_name: str = "cnt", span: str = "1 day"
) -> DataFrame:
    """Runs of consecutive windows with the same count: keys, first_start, last_start (epoch seconds), count.

    ``panes`` are :func:`pane_counts`. A pane raises the count of its keys at the first window that
    holds it and lowers it after the last one, so running sums over these two steps give every count
    without a row, or an aggregate, for each window.

    Each pane is tagged with the span(s) (``span`` long, at least the window size) in which the
    windows holding it start: one span, or two near a span boundary. Rows are then dealt out by
    (keys, span), so a hot key is split by span, and a span holds at most two steps for each of its panes.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    span_s = max(size_s, duration_seconds(span))
    pane_at = F.unix_seconds("pane")
    # starts of the windows that hold the pane: slide multiples in (pane - size, pane]
    first_start = (F.floor((pane_at - size_s) / slide_s) + 1) * slide_s
    last_start = F.floor(pane_at / slide_s) * slide_s
    spans = F.array_distinct(F.array(F.floor(first_start / span_s), F.floor(last_start / span_s)))
    tagged = panes.select("pane", *keys, "pane_cnt", F.explode(spans).alias("_span")).repartition(*keys, "_span")
    # those of them that start inside the span
    lo = F.greatest(first_start, F.ceil(F.col("_span") * span_s / slide_s) * slide_s)
    hi = F.least(last_start, F.ceil((F.col("_span") + 1) * span_s / slide_s) * slide_s - slide_s)
    up = F.struct(lo.alias("at"), F.col("pane_cnt").alias("by"))
    down = F.struct((hi + slide_s).alias("at"), (-F.col("pane_cnt")).alias("by"))
    steps = tagged.select(*keys, "_span", F.explode(F.when(lo <= hi, F.array(up, down))).alias("_step"))
    by_time = Window.partitionBy(*keys, "_span").orderBy("first_start")
    runs = steps.select(*keys, "_span", F.col("_step.at").alias("first_start"), F.col("_step.by").alias("_by")).select(
        *keys,
        "first_start",
        (F.lead("first_start").over(by_time) - slide_s).alias("last_start"),
        F.sum("_by").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias(count_name),
    )
    # steps at the same time leave runs without a window between them
    return runs.where((F.col("last_start") >= F.col("first_start")) & (F.col(count_name) > 0))


def run_counts(runs: DataFrame, keys: Sequence[str], size: str, slide: str, count_name: str = "cnt") -> DataFrame:
    """Rows per (window, keys) of :func:`sliding_runs`: window_end, keys, count."""
    starts = runs.select(*keys, count_name, F.explode(each_window("first_start", "last_start", slide)).alias("_start"))
    return starts.select(F.timestamp_seconds(F.col("_start") + duration_seconds(size)).alias("window_end"), *keys, count_name)


def each_window(first_start: Column | str, last_start: Column | str, slide: str) -> Column:
    """The window starts from ``first_start`` to ``last_start``, to be exploded."""
    return F.sequence(first_start, last_start, F.lit(duration_seconds(slide)).cast("bigint"))


def sliding_counts(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: str,
    slide: str,
    count_name: str = "cnt",
    span: str = "1 day",
) -> DataFrame:
    """Rows per (sliding window, keys): window_end, keys, count.

    They are spread out last, from :func:`sliding_runs`: no task holds, sorts or sends a row for
    each window."""
    size_s = duration_seconds(size)
    panes = pane_counts(df, ts, keys, size, slide)
    if pane_length(size, slide) == size_s:
        end = (F.col("pane") + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end")
        return panes.select(end, *keys, F.col("pane_cnt").alias(count_name))
    return run_counts(sliding_runs(panes, keys, size, slide, count_name, span), keys, size, slide, count_name)


def with_event_time(
    df: DataFrame,
    column: str,
    unit: str = "seconds",
    name: str = "ts",
    delay: str | None = None,
) -> DataFrame:
    """Add the event time ``name`` from an epoch ``column`` (``"seconds"``, ``"millis"``) or
    a ``"timestamp"``; with ``delay``, also declare the watermark (largest time seen minus
    ``delay``) that streams use to close windows and drop late rows."""
    c = F.col(column)
    if unit == "seconds":
        ts = F.timestamp_seconds(c)
    elif unit == "millis":
        ts = F.timestamp_millis(c)
    elif unit == "timestamp":
        ts = c.cast("timestamp")
    else:
        raise ValueError("unit must be seconds, millis or timestamp")
    out = df.withColumn(name, ts)
    return out.withWatermark(name, delay) if delay else out
