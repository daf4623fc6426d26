"""Raw text lines to typed tables.

``parse_*_lines`` return every input line with an ``ok`` flag and the typed fields, so one
pass both types the good lines and identifies the malformed ones. ``parse_*_log`` keep the
typed rows of the good lines and ``malformed_*_lines`` the rest, for a quarantine;
``line_quality`` counts both per file. Word lines are cut into tokens by :func:`tokenize`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_keep_inner, strict_long, trim_control

# Largest epoch-second count whose microseconds fit in a 64-bit timestamp, less a year, so that
# the ends of windows around it fit too.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854 - 366 * 86_400

BEHAVIOR_FIELDS = ["user_id", "product_id", "category_id", "behavior", "ts", "session_id"]
ACCESS_FIELDS = ["ip", "user_id", "ts", "method", "url"]

# d/M/yyyy:H:m:s with one or two digits per field and a four-digit year.
_ACCESS_TIME = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _field(fields: Column, i: int) -> Column:
    return trim_control(F.get(fields, i))


# Each parser works in stages of projections: split once, trim each used field once,
# convert each field once, then judge. Every stage references the one before by column
# name, and Catalyst does not merge projections where that would repeat a costly
# expression, so nothing is computed twice per line.


def _behavior_stages(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    split = df.select(*keep, split_keep_inner(line_col, ",").alias("_f"))
    trimmed = split.select(
        *keep, F.size("_f").alias("_n"), *[_field(F.col("_f"), i).alias(f"_f{i}") for i in range(6)]
    )
    typed = trimmed.select(
        *keep,
        "_n",
        strict_long("_f0").alias("user_id"),
        strict_long("_f1").alias("product_id"),
        strict_long("_f2").alias("category_id"),
        F.col("_f3").alias("behavior"),
        strict_long("_f4").alias("_secs"),
        F.col("_f5").alias("session_id"),
    )
    ok = F.coalesce(
        (F.col("_n") >= 6)
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("_secs").between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS),
        F.lit(False),
    )
    judged = typed.select(*keep, ok.alias("ok"), *[c for c in typed.columns if c not in keep and c != "_n"])
    return judged.select(
        *keep,
        "ok",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in ["user_id", "product_id", "category_id", "behavior"]],
        F.when(F.col("ok"), F.timestamp_seconds("_secs")).alias("ts"),
        F.when(F.col("ok"), F.col("session_id")).alias("session_id"),
    )


def _access_stages(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    split = df.select(*keep, split_keep_inner(line_col, " ").alias("_f"))
    used = {0: "ip", 1: "user_id", 3: "_when", 5: "method", 6: "url"}
    trimmed = split.select(*keep, F.size("_f").alias("_n"), *[_field(F.col("_f"), i).alias(n) for i, n in used.items()])
    shaped = trimmed.select(
        *keep, "_n", "ip", "user_id", "method", "url",
        F.when(F.col("_when").rlike(_ACCESS_TIME), F.split("_when", "[/:]")).alias("_parts"),
    )
    units = ["_day", "_month", "_year", "_hour", "_minute", "_second"]
    numbers = shaped.select(
        *keep, "_n", "ip", "user_id", "method", "url",
        *[F.get("_parts", i).try_cast("int").alias(unit) for i, unit in enumerate(units)],
    )
    time = F.try_make_timestamp("_year", "_month", "_day", "_hour", "_minute", "_second", F.lit("UTC"))
    timed = numbers.select(
        *keep, "_n", "ip", "user_id", "method", "url",
        F.when(F.expr("_hour <= 23 AND _minute <= 59 AND _second <= 59"), time).alias("ts"),
    )
    ok = F.coalesce((F.col("_n") >= 7) & F.col("ts").isNotNull(), F.lit(False))
    judged = timed.select(*keep, ok.alias("ok"), "ip", "user_id", "ts", "method", "url")
    return judged.select(*keep, "ok", *[F.when(F.col("ok"), F.col(c)).alias(c) for c in ACCESS_FIELDS])


def parse_behavior_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every input line with ``ok`` and the behaviour fields (null where not ok).

    Format: ``user_id,product_id,category_id,behavior,epoch_seconds,session_id``. At least
    six fields after dropping empty trailing ones; further fields are ignored. The four
    numeric fields must be signed 64-bit integers; the time must be a representable
    timestamp.
    """
    return _behavior_stages(lines, line_col, list(keep))


def parse_access_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every input line with ``ok`` and the access-log fields (null where not ok).

    Format: ``ip user - d/M/yyyy:H:m:s zone METHOD url [more]``, cut at every single space.
    At least seven fields; the time must be a real date and time, read as UTC.
    """
    return _access_stages(lines, line_col, list(keep))


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds.

    A plain filter on the judged parse would be pushed down through the parse stages and
    inline the whole parse into the predicate several times over. Emitting the wanted rows
    from a one-element array keeps the parse below a generator, which Catalyst does not
    push predicates through, so each line is parsed once.
    """
    picked = df.select(F.explode(F.when(condition, F.array(F.struct(*columns)))).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def parse_behavior_log(lines: DataFrame) -> DataFrame:
    """Typed behaviour records of the well-formed lines, keyed by line_id."""
    return rows_where(parse_behavior_lines(lines), F.col("ok"), ["line_id", *BEHAVIOR_FIELDS])


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed request records of the well-formed access-log lines, keyed by line_id."""
    return rows_where(parse_access_lines(lines), F.col("ok"), ["line_id", *ACCESS_FIELDS])


def malformed_behavior_lines(lines: DataFrame) -> DataFrame:
    """The lines that give no behaviour record: line_id, file_name, line."""
    judged = parse_behavior_lines(lines, keep=("line_id", "file_name", "line"))
    return rows_where(judged, ~F.col("ok"), ["line_id", "file_name", "line"])


def malformed_access_lines(lines: DataFrame) -> DataFrame:
    """The lines that give no request record: line_id, file_name, line."""
    judged = parse_access_lines(lines, keep=("line_id", "file_name", "line"))
    return rows_where(judged, ~F.col("ok"), ["line_id", "file_name", "line"])


def line_quality(lines: DataFrame, parser) -> DataFrame:
    """Per file: lines, parsed and malformed counts; ``parser`` is a ``parse_*_lines``."""
    judged = parser(lines, keep=("file_name",))
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ok"), 1)).alias("parsed"),
        F.count(F.when(~F.col("ok"), 1)).alias("malformed"),
    )


def tokenize(lines: DataFrame, line_col: str = "line", sep: str = ",", order: str = "seq") -> DataFrame:
    """One row per token: order value of the line, pos (0-based), word.

    Empty tokens at the end of a line are dropped, other empty tokens kept; a line of
    separators only gives none, an empty line one empty token and a null line none.
    Tokens keep their case and white space.
    """
    return lines.select(
        F.col(order),
        F.posexplode(split_keep_inner(line_col, sep)).alias("pos", "word"),
    )
