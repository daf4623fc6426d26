"""Typed input tables and their declared schemas.

Every table lives as ``<folder>/<name>.parquet``. Readers always pass the declared schema,
so nothing is inferred from data and a stream can be started on the same folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Typed user behaviour records, in arrival order ``seq``.
BEHAVIOR_EVENTS = _schema(
    ("seq", LongType()), ("user_id", LongType()), ("product_id", LongType()), ("category_id", LongType()),
    ("behavior", StringType()), ("ts", TimestampType()), ("session_id", StringType()),
)
# Raw behaviour-log lines: user,product,category,behavior,epoch_seconds,session.
BEHAVIOR_LINES = _schema(("line_id", LongType()), ("file_name", StringType()), ("line", StringType()))
# Raw web access-log lines.
ACCESS_LINES = _schema(("line_id", LongType()), ("file_name", StringType()), ("line", StringType()))
# Comma-separated word lines.
WORD_LINES = _schema(("seq", LongType()), ("line", StringType()))
# Keyed numeric records.
KEYED_VALUES = _schema(("seq", LongType()), ("key", LongType()), ("value", LongType()))
# Named records delivered in lanes.
NAMED_VALUES = _schema(("seq", LongType()), ("lane", IntegerType()), ("name", StringType()), ("value", IntegerType()))

SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS,
    "behavior_lines": BEHAVIOR_LINES,
    "access_lines": ACCESS_LINES,
    "word_lines": WORD_LINES,
    "keyed_values": KEYED_VALUES,
    "named_values": NAMED_VALUES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` read with its declared schema (or the file's, if it has none)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream of the Parquet files that arrive at its path."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name))


def check_schema(actual: StructType, declared: StructType, where: str) -> None:
    """Fail unless ``actual`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise ValueError(f"{where}: columns {got} do not match the declared schema {want}")


def _footer(uri: str) -> str:
    """Column names and types of a Parquet file, as Spark reads them; only the footer is read."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        found = pq.ParquetFile(file)
        old_times = {c.name for c in map(found.schema.column, range(len(found.schema))) if c.physical_type == "INT96"}
        types = [(f.name, TimestampType() if f.name in old_times else from_arrow_type(f.type)) for f in found.schema_arrow]
    return _columns(types)


def _columns(types: Iterable[tuple[str, DataType]]) -> str:
    return ", ".join(f"{name} {kind.simpleString()}" for name, kind in types)


def check_files(files: DataFrame, declared: StructType) -> None:
    """Fail unless each Parquet file in ``files`` (file) has exactly the declared columns. Tasks read the
    footers, so this takes as many files as a cluster can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_footer(uri) for uri in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["file", "columns"])

    want = _columns((f.name, f.dataType) for f in declared)
    other = files.select("file").mapInArrow(run, "file STRING, columns STRING").where(F.col("columns") != want).first()
    if other:
        raise ValueError(f"{other['file']}: columns ({other['columns']}) do not match the declared schema ({want})")


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType = BEHAVIOR_EVENTS,
    required: tuple[str, ...] = ("user_id", "ts"),
) -> tuple[DataFrame, DataFrame]:
    """Load records under a declared schema; split off those missing a required field.

    The file's own schema (read from the Parquet footers only) must equal the declared one,
    otherwise the job fails instead of silently filling missing columns with nulls.
    Returns ``(valid, invalid)``; together they are the input as a multiset.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    df = spark.read.schema(schema).parquet(path)
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return df.where(complete), df.where(~complete)
