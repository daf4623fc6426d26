"""Comparison of a Spark DataFrame with the result of expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["behavior_events", "behavior_lines", "access_lines", "word_lines", "keyed_values", "named_values"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return int(v) if float(v).is_integer() and abs(v) < 2**53 else round(float(v), 9)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value // 1000)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duck_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    """Rows of ``sql``; times become epoch microseconds and dates ISO text."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            cols.append(f'epoch_us("{name}") AS "{name}"')
        elif t == "DATE":
            cols.append(f'CAST("{name}" AS VARCHAR) AS "{name}"')
        else:
            cols.append(f'"{name}"')
    pdf = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()
    return list(pdf.columns), rows_of_pandas(pdf)


def spark_rows(df) -> tuple[list[str], Counter]:
    """Rows of ``df``; times become epoch microseconds and dates ISO text."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType | TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return list(df.columns), rows_of_pandas(df.select(*cols).toPandas())


def differences(df, sql: str, folder: str, show: int = 5) -> str | None:
    """None when the rows match as multisets, else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return None
    extra = list((s_rows - d_rows).elements())[:show]
    missing = list((d_rows - s_rows).elements())[:show]
    return (
        f"{sum(s_rows.values())} rows vs {sum(d_rows.values())}; "
        f"only in Spark: {extra}; only in SQL: {missing}"
    )
