"""Sessions: runs of a key's rows without a gap longer than a limit.

A window over all rows of a key would put a busy key into one task. Rows are therefore first
aggregated per (key, pane), where a pane is a slot as long as the allowed gap: rows of one
pane always belong to the same session. Only the panes, at most one per key and slot of
time, are then ordered and numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_seconds


def pane(ts: Column | str, gap: str) -> Column:
    """Start, in microseconds, of the slot of length ``gap`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(duration_seconds(gap) * 1_000_000))


def number_sessions(panes: DataFrame, key: str, first: str, last: str, gap: str) -> DataFrame:
    """Add ``session_no`` to the panes of each key, whose rows lie between ``first`` and ``last``.

    A pane starts a new session when its first row comes more than ``gap`` after the last row
    of the pane before it.
    """
    in_order = Window.partitionBy(key).orderBy(first)
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_order))
    starts = F.when(pause > duration_seconds(gap) * 1_000_000, 1).otherwise(0)
    return panes.withColumn("_starts", starts).withColumn("session_no", F.sum("_starts").over(in_order)).drop("_starts")
