"""Jobs over comma-separated word lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ordered, parse
from eventlens.session import run_dir
from eventlens.sinks.text import write_text_lines
from eventlens.sources.tables import read_table


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: seq, pos, word."""
    return parse.tokenize(_words(spark, folder))


def count_words(lines: DataFrame, sep: str = ",", out: str | None = None) -> DataFrame:
    """Occurrences of every token; with ``out``, also written as ``word<TAB>cnt`` text lines."""
    counts = parse.tokenize(lines, sep=sep).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    if out:
        rendered = counts.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("line"))
        write_text_lines(rendered, out)
    return counts


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every comma-separated token over all lines."""
    return count_words(_words(spark, folder), ",", f"{run_dir(spark, 'word_count')}/counts")


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with the running count of its word in (seq, pos) order."""
    tokens = parse.tokenize(_words(spark, folder))
    out = ordered.running_sums(tokens, ["word"], ["seq", "pos"], {"cnt": F.lit(1).cast("bigint")})
    return out.select("seq", "pos", "word", "cnt")


# SQL stating the expected result (DuckDB, input tables registered as views under their names).
# Tokens: cut at commas, trailing empty tokens dropped, commas-only lines give none.
TOKENS_SQL = """
split AS (
  SELECT seq, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS arr
  FROM word_lines WHERE line IS NOT NULL),
tokens AS (SELECT seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS word FROM split)"""

TOKENIZE_SQL = f"WITH {TOKENS_SQL} SELECT seq, pos, word FROM tokens"

WORD_COUNT_SQL = f"WITH {TOKENS_SQL} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""WITH {TOKENS_SQL}
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS cnt
FROM tokens"""
