"""Parsed log lines in one table, whose partitions keep typed rows and malformed lines apart.

Each line is read and parsed once: both kinds leave the same pass, instead of one pass for the
typed table and another for the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.parse import ACCESS_FIELDS, BEHAVIOR_FIELDS, parse_access_lines, parse_behavior_lines

_LINE = "line_id LONG, file_name STRING, line STRING"
#: By kind of log: the parser, the typed fields and the table's columns.
KINDS = {
    "behavior": (
        parse_behavior_lines, BEHAVIOR_FIELDS,
        f"{_LINE}, user_id LONG, product_id LONG, category_id LONG, behavior STRING, ts TIMESTAMP, session_id STRING, ok BOOLEAN",
    ),
    "access": (
        parse_access_lines, ACCESS_FIELDS,
        f"{_LINE}, ip STRING, user_id STRING, ts TIMESTAMP, method STRING, url STRING, ok BOOLEAN",
    ),
}


def judged_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Every line once: its typed fields if it is ``ok``, else its file and text."""
    parser, fields, _ = KINDS[kind]
    judged = parser(lines, keep=("line_id", "file_name", "line"))
    texts = [F.when(~F.col("ok"), F.col(c)).alias(c) for c in ("file_name", "line")]
    return judged.select("line_id", *texts, *fields, "ok")


def write_parsed(lines: DataFrame, kind: str, out: str) -> None:
    """Parse ``lines`` of a ``"behavior"`` or ``"access"`` log into the table at ``out``."""
    judged_lines(lines, kind).write.mode("overwrite").partitionBy("ok").parquet(out)


def typed_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The well-formed lines' records: line_id and the typed fields."""
    _, fields, schema = KINDS[kind]
    return spark.read.schema(schema).parquet(out).where("ok").select("line_id", *fields)


def malformed_lines(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The quarantine: line_id, file_name and line of all lines that give no record."""
    return spark.read.schema(KINDS[kind][2]).parquet(out).where("NOT ok").select("line_id", "file_name", "line")
