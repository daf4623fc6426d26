"""Row filters on behaviour records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import ascii_case_equals


def filter_behavior(df: DataFrame, behavior: str = "P", column: str = "behavior") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` ignoring ASCII case, compared whole.

    No trimming: ``' P'``, ``'pv'``, the full-width ``'Ｐ'``, empty text and null fail.
    """
    return df.where(ascii_case_equals(column, behavior))


def page_views(
    df: DataFrame,
    behavior: str = "P",
    required: Sequence[str] = ("user_id", "ts"),
    column: str = "behavior",
) -> DataFrame:
    """Page-view rows that also have every ``required`` column filled."""
    out = filter_behavior(df, behavior, column)
    for name in required:
        out = out.where(F.col(name).isNotNull())
    return out


def project_visitors(df: DataFrame, order: str = "seq") -> DataFrame:
    """The columns visitor counting needs: order, event time and visitor id."""
    return df.select(order, "ts", "user_id")
