"""Text folders: one row per line, with its file and 1-based position in the file.

Lines end at ``\\n``; a carriage return right before it belongs to the line end. Position
numbering does not funnel a file through one task, nor does it move any line: each split of a
file counts its lines, the counts are summed over the earlier splits of the same file, and every
line adds its place inside its split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _relative(path_col, root: str):
    """Path of a file relative to the folder ``root`` that was read, without URI escapes."""
    marker = root.removeprefix("file:") if "://" not in root else "/" + root.split("://", 1)[1].lstrip("/")
    marker = re.sub("/+", "/", marker).rstrip("/") + "/"
    # A plus sign is itself in a path, but url_decode would make it a space.
    path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    at = F.instr(path, marker)
    outside = F.raise_error(F.concat(F.lit(f"not below {marker}: "), path)).cast("string")
    return F.when(at > 0, F.substring(path, at + len(marker), F.length(path))).otherwise(outside)


def _raw_lines(df: DataFrame, root: str) -> DataFrame:
    return df.select(
        _relative(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give each line its 1-based position in its file from (split start, scan order).

    ``raw`` must come straight from a scan (or a micro-batch of one), so that scan order
    inside a split is file order and a split's lines follow each other.
    """
    placed = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    starts = splits.select("file_name", "_split", (before + 1 - F.col("_first")).alias("_shift"))
    numbered = placed.join(F.broadcast(starts), ["file_name", "_split"])
    return numbered.select("file_name", (F.col("_pos") + F.col("_shift")).alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every line of every text file under ``folder`` (and its subfolders) whose name
    matches ``pattern``: file_name, line_no, line."""
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(folder)
    )
    return number_lines(_raw_lines(df, folder))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files as they arrive in ``folder`` (before numbering).

    Columns: file_name, _split, line. Numbering needs the whole file, which a
    micro-batch always holds, so :func:`number_lines` runs per micro-batch in the sink.
    """
    df = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder)
    )
    return _raw_lines(df, folder)
