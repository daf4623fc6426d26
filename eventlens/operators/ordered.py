"""Values that depend on arrival order: running sums, ranks, count blocks and lateness.

All of them need, for each row, an aggregate over the earlier rows of its group. A plain
``Window.partitionBy(keys).orderBy(order)`` sends a whole group to one task, so a single hot
key (one key may hold a third of all rows) would serialise the job. Instead the order range
of every group is cut into buckets:

1. aggregate each (group, bucket): one small row per bucket, combined map-side;
2. prefix-aggregate those bucket rows per group (a window over the small table);
3. join the prefix back on (group, bucket) and finish with a window over
   (group, bucket), which holds at most one bucket of rows.

A bucket holds at most ``bucket_width`` consecutive order values, so the largest window
partition is bounded however skewed the keys are. The default of 65,536 keeps the small
tables small too: a global order over 10^12 rows has about 1.5 * 10^7 bucket rows, and
the join back becomes a broadcast only when adaptive execution measures it small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16

_BKT = "_ordered_bucket"


def order_bucket(order: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integer order value: consecutive ranges of ``width`` values."""
    c = F.col(order) if isinstance(order, str) else order
    return F.floor(c / F.lit(width)).cast("bigint")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    bucket: Column | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add, per row, the inclusive running sum of each value over its group in ``order``.

    ``keys`` define the groups (none means one global order); rows of a group are ordered
    by ``order`` and rows that tie on all of it are taken in an arbitrary but fixed order.
    ``bucket`` must not decrease along ``order``; it defaults to buckets of the first order
    column. Key columns must not be null.
    """
    keys = list(keys)
    order = list(order)
    if bucket is None:
        bucket = order_bucket(order[0], bucket_width)
    vals = {f"_v_{name}": col for name, col in values.items()}
    d = df.withColumn(_BKT, bucket)
    for tmp, col in vals.items():
        d = d.withColumn(tmp, col)

    per_bucket = d.groupBy(*keys, _BKT).agg(*[F.sum(tmp).alias(tmp) for tmp in vals])
    earlier = Window.partitionBy(*keys).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        _BKT,
        *[F.coalesce(F.sum(tmp).over(earlier), F.lit(0)).alias(f"_o{tmp}") for tmp in vals],
    )

    inside = Window.partitionBy(*keys, _BKT).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(offsets, on=[*keys, _BKT])
    for name in values:
        tmp = f"_v_{name}"
        out = out.withColumn(name, F.col(f"_o{tmp}") + F.sum(tmp).over(inside))
    return out.drop(_BKT, *vals, *[f"_o{tmp}" for tmp in vals])


def ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "rank",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order``."""
    return running_sums(df, keys, order, {name: F.lit(1).cast("bigint")}, bucket_width=bucket_width)


def prior_max(
    df: DataFrame,
    order: str,
    value: str,
    name: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the largest ``value`` among rows with a strictly smaller ``order`` (null if none).

    ``order`` is an integer column; rows that share it see the same result. The global
    prefix runs over one row per bucket, never over the rows themselves.
    """
    d = df.withColumn(_BKT, order_bucket(order, bucket_width))
    per_bucket = d.groupBy(_BKT).agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(_BKT, F.max("_bmax").over(earlier).alias("_omax"))
    inside = Window.partitionBy(_BKT).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (
        d.join(offsets, on=_BKT)
        .withColumn(name, F.greatest(F.col("_omax"), F.max(value).over(inside)))
        .drop(_BKT, "_omax")
    )


def running_total(df: DataFrame, key: str = "key", value: str = "value", order: str = "seq",
                  name: str = "running_total") -> DataFrame:
    """Every row with a non-null key and value, plus the running total of its key."""
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return running_sums(kept, [key], [order], {name: F.col(value)})


def count_blocks(df: DataFrame, key: str = "key", value: str = "value", order: str = "seq",
                 n: int = 3) -> DataFrame:
    """Averages of consecutive blocks of ``n`` values per key; incomplete blocks are withheld.

    Rows with a null key or value are skipped. The i-th row of a key (from 1, in ``order``)
    is in block ``(i - 1) div n``. The average is the exact integer sum divided by ``n``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    ranked = ranks(kept.select(key, value, order), [key], [order], "_rank")
    blocks = ranked.withColumn("block_no", F.floor((F.col("_rank") - 1) / F.lit(n)).cast("bigint"))
    return (
        blocks.groupBy(F.col(key).alias("key"), "block_no")
        .agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == n)
        .select("key", "block_no", (F.col("_sum").cast("double") / F.lit(float(n))).alias("avg_value"))
    )


def fixed_size_batches(
    df: DataFrame,
    n: int,
    order: str = "seq",
    item_cols: Sequence[str] = ("seq", "name", "value"),
    lane: str | None = None,
    keep_remainder: bool = False,
) -> DataFrame:
    """Records cut into batches of ``n`` in ``order``, per lane if ``lane`` is given.

    Rank r (from 1) goes to batch ``(r - 1) div n``; items are structs of ``item_cols`` in
    order. Only complete batches are returned, unless ``keep_remainder`` is set, in which
    case a boolean column ``complete`` tells them apart.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [lane] if lane else []
    ranked = ranks(df, keys, [order], "_rank")
    batched = ranked.withColumn("batch_no", F.floor((F.col("_rank") - 1) / F.lit(n)).cast("bigint"))
    grouped = batched.groupBy(*keys, "batch_no").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in item_cols]))).alias("items"),
        F.count(F.lit(1)).alias("_n"),
    )
    if keep_remainder:
        return grouped.withColumn("complete", F.col("_n") == n).drop("_n")
    return grouped.where(F.col("_n") == n).drop("_n")
