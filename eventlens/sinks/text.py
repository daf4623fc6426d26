"""Records rendered as one readable text line each, written as UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def render_behavior_lines(df: DataFrame) -> DataFrame:
    """seq and ``UserBehavior{userId=.., productId=.., categoryId=.., behavior='..',
    timeStamp=.., sessionId='..'}`` with the time in whole epoch seconds; nulls print as null."""
    line = F.concat(
        F.lit("UserBehavior{userId="), _num("user_id"),
        F.lit(", productId="), _num("product_id"),
        F.lit(", categoryId="), _num("category_id"),
        F.lit(", behavior='"), F.coalesce(F.col("behavior"), F.lit("null")),
        F.lit("', timeStamp="), F.coalesce(F.unix_seconds("ts").cast("string"), F.lit("null")),
        F.lit(", sessionId='"), F.coalesce(F.col("session_id"), F.lit("null")),
        F.lit("'}"),
    )
    return df.select("seq", line.alias("line"))


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one line per row of ``column`` as UTF-8 text files under ``path``."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
