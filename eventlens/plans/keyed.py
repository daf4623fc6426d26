"""Jobs over keyed and named records that depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ordered
from eventlens.session import run_dir
from eventlens.sinks.batches import deliver_batches
from eventlens.sources.tables import KEYED_VALUES, check_schema, read_table, table_path


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_values")


def keyed_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: exact total of its values and the number of counted rows."""
    kept = _keyed(spark, folder).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return kept.groupBy("key").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows"))


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted record with its key's running total in seq order."""
    out = ordered.running_total(_keyed(spark, folder))
    return out.select("seq", "key", "value", "running_total")


def count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Averages of consecutive blocks of fifty values per key."""
    return ordered.count_blocks(_keyed(spark, folder), n=50)


def averages_job(spark: SparkSession, path: str, out: str, n: int = 3) -> DataFrame:
    """Block averages of the records at ``path`` (declared schema seq, key, value BIGINT).

    Rows with a null key or value are skipped; the averages table is written to ``out``.
    """
    check_schema(spark.read.parquet(path).schema, KEYED_VALUES, path)
    records = spark.read.schema(KEYED_VALUES).parquet(path)
    ordered.count_blocks(records, n=n).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyed_average(spark: SparkSession, folder: str) -> DataFrame:
    """Averages of consecutive blocks of three values per key, written as a table."""
    out = f"{run_dir(spark, 'keyed_average')}/averages"
    return averages_job(spark, table_path(folder, "keyed_values"), out, n=3)


def fixed_size_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Named records of each lane in batches of one hundred; remainders are held back."""
    records = read_table(spark, folder, "named_values")
    base = run_dir(spark, "fixed_size_batches")
    out = deliver_batches(spark, records, 100, f"{base}/batches", f"{base}/state", run=0, lane="lane")
    return out.select("lane", "batch_no", "items")


def batched_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """All named records in one serial delivery, in batches of two."""
    records = read_table(spark, folder, "named_values")
    base = run_dir(spark, "batched_delivery")
    out = deliver_batches(spark, records, 2, f"{base}/batches", f"{base}/state", run=0)
    return out.select("batch_no", "items")


# SQL stating the expected result (DuckDB, input tables registered as views under their names).
COUNTED_SQL = "key IS NOT NULL AND value IS NOT NULL"

KEYED_SUM_SQL = f"""
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS rows FROM keyed_values WHERE {COUNTED_SQL} GROUP BY key"""

RUNNING_SUM_SQL = f"""
SELECT seq, key, value,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
FROM keyed_values WHERE {COUNTED_SQL}"""


def _blocks_sql(n: int) -> str:
    return f"""
WITH r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS i FROM keyed_values WHERE {COUNTED_SQL})
SELECT key, CAST((i - 1) // {n} AS BIGINT) AS block_no, CAST(sum(value) AS DOUBLE) / {n} AS avg_value
FROM r GROUP BY ALL HAVING count(*) = {n}"""


COUNT_WINDOW_AVG_SQL = _blocks_sql(50)

KEYED_AVERAGE_SQL = _blocks_sql(3)

FIXED_SIZE_BATCHES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY lane ORDER BY seq) AS i FROM named_values)
SELECT lane, CAST((i - 1) // 100 AS BIGINT) AS batch_no,
       list({'seq': seq, 'name': name, 'value': value} ORDER BY seq) AS items
FROM r GROUP BY ALL HAVING count(*) = 100"""

BATCHED_DELIVERY_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS i FROM named_values)
SELECT CAST((i - 1) // 2 AS BIGINT) AS batch_no, list({'seq': seq, 'name': name, 'value': value} ORDER BY seq) AS items
FROM r GROUP BY ALL HAVING count(*) = 2"""
