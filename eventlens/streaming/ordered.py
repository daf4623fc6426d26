"""Streams whose results depend on the order of rows: totals, blocks, batches, lateness.

State is kept in tables under a state folder, one version for each micro-batch, instead of in a
store that is dealt out by key: a key with a third of all rows would land in one task there.
Each micro-batch works with the operators of :mod:`eventlens.operators.ordered`, which cut a
key's rows into buckets. What earlier batches have come to enters as one more row before a
key's first, so nothing but those few rows is carried over.

Files of a table need not be in order. Rows that arrive before rows of smaller order are held
back until no file that was there when the stream started has smaller ones left. So results are
those of the whole table, however its rows are spread over files. Rows of files that come later
are taken as they come.

A micro-batch that is run again reads only what earlier ones left, and overwrites its own version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.timefmt import window_end_text
from eventlens.operators.lateness import closed_windows, judge_lateness
from eventlens.operators.ordered import running_sums
from eventlens.operators.windows import duration_seconds
from eventlens.sinks.upsert import UpsertLog

FILE = "_file"
COMPACT_EVERY = 100
#: Comes before every row's order, and after it.
FIRST, LAST = -(1 << 62), (1 << 63) - 1

Step = Callable[[DataFrame, int], None]


def with_file(records: DataFrame) -> DataFrame:
    """A stream of files with the file of each row, which :func:`start_in_order` needs."""
    return records.select("*", F.col("_metadata.file_path").alias(FILE))


def file_starts(table: DataFrame, order: str) -> DataFrame:
    """(_file, first): the smallest `order` in each file of a table."""
    return table.groupBy(F.col("_metadata.file_path").alias(FILE)).agg(F.min(order).alias("first"))


def read_versions(spark: SparkSession, path: str, schema: str, below: int = LAST) -> DataFrame:
    """What micro-batches before `below` wrote under `path`."""
    try:
        return spark.read.schema(f"{schema}, batch LONG").parquet(path).where(F.col("batch") < below).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _released(batch: DataFrame, number: int, order: str, state: str, starts: DataFrame) -> DataFrame:
    """The rows of this micro-batch and of earlier ones whose turn has come."""
    spark = batch.sparkSession
    batch.select(FILE).distinct().write.mode("overwrite").parquet(f"{state}/files/batch={number}")
    unread = starts.join(read_versions(spark, f"{state}/files", f"{FILE} STRING", number + 1), FILE, "left_anti")
    upto = unread.agg(F.min("first")).first()[0]
    before = read_versions(spark, f"{state}/turn", "upto LONG", number).agg(F.max("upto")).first()[0]
    before = FIRST if before is None else before
    upto = max(before, LAST if upto is None else upto)
    spark.createDataFrame([(upto,)], "upto LONG").write.mode("overwrite").parquet(f"{state}/turn/batch={number}")

    rows = batch.drop(FILE)
    early = F.coalesce(F.col(order) >= upto, F.lit(False))
    if upto < LAST:  # else no file is waited for
        rows.where(early).write.mode("overwrite").parquet(f"{state}/held/batch={number}")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    held = read_versions(spark, f"{state}/held", schema, number)
    return rows.where(~early).unionByName(held.where((F.col(order) >= before) & (F.col(order) < upto)))


def start_in_order(
    records: DataFrame, order: str, starts: DataFrame, step: Step, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run `step` on the rows of each micro-batch whose turn has come.

    `records` have the file of each row (:func:`with_file`), and `starts` the smallest `order` of the
    files that are there already (:func:`file_starts`). `order` is an integer column.
    """
    # micro-batches read these few rows instead of the whole table's order
    starts.write.mode("overwrite").parquet(f"{state}/starts")
    starts = starts.sparkSession.read.schema(starts.schema).parquet(f"{state}/starts")

    def write(batch: DataFrame, number: int) -> None:
        step(_released(batch, number, order, state, starts), number)

    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


class Carry:
    """The latest state of each key that micro-batches before the current one left."""

    def __init__(self, path: str, keys: Sequence[str], schema: str):
        self.log, self.keys = UpsertLog(path, keys, schema), list(keys)

    def before(self, spark: SparkSession, number: int, keys: DataFrame | None = None) -> DataFrame:
        """The state before micro-batch `number`, of the given keys only."""
        if number and number % COMPACT_EVERY == 0:
            self.log.compact(spark, number - 1)
        found = self.log.read(spark, below=2 * number + 1)
        return found if keys is None else found.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def after(self, state: DataFrame, number: int) -> None:
        self.log.write(state, number)


# ---- running totals -----------------------------------------------------------------------

def running_totals(out: str, state: str) -> Step:
    """Every record with a key and a value, with its key's total up to there, to `out`."""
    carry = Carry(f"{state}/totals", ["key"], "key LONG, total LONG")

    def step(ready: DataFrame, number: int) -> None:
        spark = ready.sparkSession
        rows = ready.where("key IS NOT NULL AND value IS NOT NULL").select("seq", "key", "value")
        carried = carry.before(spark, number, rows)
        first = carried.select(F.lit(FIRST).alias("seq"), "key", F.col("total").alias("value"))
        summed = running_sums(rows.unionByName(first), ["key"], ["seq"], {"running_total": F.col("value")})
        summed.where(F.col("seq") > FIRST).select("seq", "key", "value", "running_total").write.mode("overwrite").parquet(f"{out}/batch={number}")
        new = spark.read.parquet(f"{out}/batch={number}").select("key", F.col("value").alias("total"))
        carry.after(new.unionByName(carried).groupBy("key").agg(F.sum("total").alias("total")), number)

    return step


# ---- blocks of n rows ---------------------------------------------------------------------

def blocks(key: str, n: int, fields: Sequence[str], order: str, out: str, state: str) -> Step:
    """The rows of each `key` in blocks of `n`, to `out`: key, block_no (from 0) and items (structs of
    the `fields`, `order` first). Blocks that are not full wait for more rows, as `complete=false`.

    Carried over are each key's number of rows in full blocks and its rows after these, fewer than `n`.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    fields, carry = [order, *[f for f in fields if f != order]], None

    def step(ready: DataFrame, number: int) -> None:
        nonlocal carry
        spark, item = ready.sparkSession, F.struct(*fields)
        rows = ready.where(F.col(key).isNotNull()).select(key, *fields)
        kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
        struct = "STRUCT<" + ", ".join(f"`{f}`: {kinds[f]}" for f in fields) + ">"
        carry = carry or Carry(f"{state}/blocks", [key], f"`{key}` {kinds[key]}, delivered LONG, items ARRAY<{struct}>")
        carried = carry.before(spark, number, rows)
        waiting = carried.select(key, F.explode("items").alias("item")).select(key, "item.*")
        delivered = carried.select(key, F.lit(FIRST).cast(kinds[order]).alias(order), F.col("delivered").alias("_n"))
        rows = rows.unionByName(waiting).withColumn("_n", F.lit(1).cast("long")).unionByName(delivered, allowMissingColumns=True)
        ranked = running_sums(rows, [key], [order], {"_rank": F.col("_n")}).where(F.col(order) > FIRST)
        found = ranked.groupBy(key, F.expr(f"(_rank - 1) div {n}").alias("block_no")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        found.withColumn("complete", F.size("items") == n).write.mode("overwrite").partitionBy("complete").parquet(f"{out}/batch={number}")

        found = full_blocks(spark, f"{out}/batch={number}", f"`{key}` {kinds[key]}, block_no LONG, items ARRAY<{struct}>", None)
        last = found.groupBy(key).agg(F.max_by(F.struct("block_no", "items", "complete"), "block_no").alias("last"))
        done = F.col("last.complete")
        carry.after(last.select(
            key, ((F.col("last.block_no") + done.cast("long")) * n).alias("delivered"),
            F.when(done, F.array().cast(f"ARRAY<{struct}>")).otherwise(F.col("last.items")).alias("items"),
        ), number)

    return step


def full_blocks(spark: SparkSession, out: str, schema: str, complete: bool | None = True) -> DataFrame:
    """What :func:`blocks` wrote to `out`: the full blocks, or all with a column that tells which are."""
    found = spark.read.schema(f"{schema}, complete BOOLEAN").parquet(out).drop("batch")
    return found if complete is None else found.where(F.col("complete") == complete).drop("complete")


# ---- lateness -----------------------------------------------------------------------------

def _judged(ready: DataFrame, number: int, state: str, carry: Carry, size: str, delay: str) -> DataFrame:
    """`ready` with window_end and late, as :func:`judge_lateness` has them for the whole table; rows
    without a time have neither. Also carries the largest time on."""
    spark, path = ready.sparkSession, f"{state}/closed/batch={number}"
    first = carry.before(spark, number).select(F.lit(FIRST).alias("seq"), F.col("latest").alias("ts"))
    closed_windows(ready.select("seq", "ts").unionByName(first), "ts", "seq", size, delay).write.mode("overwrite").parquet(path)
    closed = spark.read.parquet(path)
    latest = closed.agg(F.max("latest").alias("latest"))
    carry.after(latest.where("latest IS NOT NULL").select(F.lit(0).alias("one"), "latest"), number)
    judged = judge_lateness(ready, "ts", "seq", size, delay, closed=closed, untimed=True)
    return judged.where((F.col("seq") > FIRST) | F.col("ts").isNull())


def _latest(state: str) -> Carry:
    return Carry(f"{state}/latest", ["one"], "one INT, latest TIMESTAMP")


def late_rows(out: str, side: str, state: str, size: str = "1 hour", delay: str = "10 seconds") -> Step:
    """Every record with its window_end and whether it came too late for that window: those in time
    (or without a time) to `out`, late ones to the table `side`."""
    carry = _latest(state)

    def step(ready: DataFrame, number: int) -> None:
        judged = _judged(ready, number, state, carry, size, delay)
        late = F.coalesce("late", F.lit(False))
        judged.where(~late).write.mode("overwrite").parquet(f"{out}/batch={number}")
        judged.where(late).write.mode("overwrite").parquet(f"{side}/batch={number}")

    return step


# ---- running distinct counts --------------------------------------------------------------

def running_distinct(
    view: Column, out: str, state: str, size: str = "1 hour", delay: str = "10 seconds", bits: int = 28, seed: int = 77
) -> Step:
    """Every page view (a record that passes `view`) that is not late, with the number of distinct
    bitmap positions its window has had so far, to `out`: seq, window_end, uv.

    The positions seen are a table, from which windows that are closed are not read. First sightings are found by window and position and
    added up by bucket, so a busy hour is spread over many tasks.
    """
    carry, seen = _latest(state), f"{state}/seen"
    pair = ["window_end", "offset"]

    def step(ready: DataFrame, number: int) -> None:
        spark = ready.sparkSession
        latest = carry.before(spark, number).agg(F.max("latest") - F.make_dt_interval(secs=F.lit(duration_seconds(delay)))).first()[0]
        known = read_versions(spark, seen, "window_end TIMESTAMP, offset LONG", number)
        known = known if latest is None else known.where(F.col("window_end") > F.lit(latest))
        views = _judged(ready, number, state, carry, size, delay).where(view & ~F.col("late"))
        views = views.select("seq", "window_end", bitmap_offset("user_id", bits, seed).cast("long").alias("offset"))
        new = views.groupBy(*pair).agg(F.min("seq").alias("seq")).join(known, pair, "left_anti")
        new.sortWithinPartitions("window_end").write.mode("overwrite").parquet(f"{seen}/batch={number}")

        one = spark.read.parquet(f"{seen}/batch={number}").select("seq", "window_end", F.lit(1).cast("long").alias("_new"), F.lit(0).alias("_kind"))
        before = known.groupBy("window_end").agg(F.count("*").alias("_new")).withColumns({"seq": F.lit(FIRST), "_kind": F.lit(0)})
        rows = views.select("seq", "window_end", F.lit(0).cast("long").alias("_new"), F.lit(1).alias("_kind"))
        counted = running_sums(rows.unionByName(one).unionByName(before), ["window_end"], ["seq", "_kind"], {"uv": F.col("_new")})
        counted = counted.where("_kind = 1").select("seq", window_end_text("window_end").alias("window_end"), "uv")
        counted.write.mode("overwrite").parquet(f"{out}/batch={number}")

    return step
