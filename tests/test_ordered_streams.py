"""Streams that depend on the order of rows equal their table forms, however the rows are spread
over files and micro-batches, and when a micro-batch fails and is run again."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import differences, spark_rows
from conftest import data_dir
from eventlens.operators import ordered as table_forms
from eventlens.operators.lateness import judge_lateness
from eventlens.plans import streams
from eventlens.sources.tables import BEHAVIOR_EVENTS, KEYED_VALUES
from eventlens.streaming import ordered

STREAMS = [
    "running_sum_stream", "keyed_average_stream", "count_window_avg_stream", "fixed_size_batches_stream",
    "batched_delivery_stream", "late_events_stream", "running_distinct_stream",
    "abandoned_carts_stream",
]


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    """The tables in three part files each, with rows dealt out at random."""
    folder = str(tmp_path_factory.mktemp("mixed"))
    for name in ("keyed_values", "named_values", "behavior_events"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_rows_in_any_file(spark, mixed, name):
    found = getattr(streams, name)(spark, mixed, max_files=1)
    assert differences(found, getattr(streams, f"{name.upper()}_SQL"), data_dir("sf0.001")) is None


@pytest.mark.parametrize("name", STREAMS)
def test_odd_rows(spark, name):
    found = getattr(streams, name)(spark, data_dir("odd"))
    assert differences(found, getattr(streams, f"{name.upper()}_SQL"), data_dir("odd")) is None


def test_late_rows_are_judged_where_they_are_read(spark, scratch):
    at = lambda seconds: None if seconds is None else dt.datetime.fromtimestamp(seconds, dt.timezone.utc)
    # made-up times, with copies, a gap of hours, rows without a time or an order, and orders at both ends
    times = [(1, 100), (2, None), (3, 3609), (4, 150), (5, 3610), (5, 3610), (6, 150), (7, 40000), (7, 160), (8, 7300), (9, 40001),
             (None, 50000), (None, None), (-(1 << 63), 10), ((1 << 63) - 2, 20)]
    events = spark.createDataFrame([(s, 1, 1, 1, "P", at(t), "s") for s, t in times], BEHAVIOR_EVENTS)
    events.coalesce(1).write.parquet(f"{scratch}/in")
    ready = spark.read.parquet(f"{scratch}/in")
    ordered.late_rows(f"{scratch}/in_time", f"{scratch}/late", f"{scratch}/state")(ready, 0)

    closes = lambda seq, t: any(s is not None and s < seq and u is not None and u - 10 >= (t // 3600 + 1) * 3600 for s, u in times)
    judged = [(s, at(t), None if t is None else closes(s, t)) for s, t in times if t is None or (s is not None and s > ordered.FIRST)]
    found = [spark.read.parquet(f"{scratch}/{part}") for part in ("in_time", "late")]
    for part, late in zip(found, (False, True)):
        expected = sorted((r for r in judged if bool(r[2]) == late), key=str)
        times_found = part.select("seq", F.unix_seconds("ts").alias("at"), "late").collect()
        assert sorted(((r.seq, at(r.at), r.late) for r in times_found), key=str) == expected

    # the join with the closed windows moves and sorts no records
    closed = spark.read.parquet(f"{scratch}/state/closed/batch=0")
    plan = judge_lateness(ready, closed=closed)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Sort " not in plan


def test_order_of_a_table_is_read_once(spark, scratch, monkeypatch):
    frame = spark.range(1, 31).select(F.col("id").alias("seq"), F.lit(1).cast("long").alias("key"), F.col("id").alias("value"))
    frame.repartition(3).write.parquet(f"{scratch}/in")
    seen, released = [], ordered._released
    monkeypatch.setattr(ordered, "_released", lambda *given: seen.append(given[-1].inputFiles()) or released(*given))
    records = ordered.with_file(spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in"))
    starts = ordered.file_starts(spark.read.parquet(f"{scratch}/in"), "seq")
    step = ordered.running_totals(f"{scratch}/out", f"{scratch}/state")
    ordered.start_in_order(records, "seq", starts, step, f"{scratch}/state", f"{scratch}/ck").awaitTermination()
    assert len(seen) == 3 and all("/state/starts/" in file for files in seen for file in files)
    assert spark.read.parquet(f"{scratch}/out").count() == 30
    # nothing is held back once no file is waited for
    assert not os.path.exists(f"{scratch}/state/held/batch=2")


class Breaks:
    """A step that fails once, after it has written everything of the micro-batch `number`."""

    def __init__(self, step, number):
        self.step, self.number = step, number

    def __call__(self, ready, number):
        self.step(ready, number)
        if number == self.number:
            self.number = None
            raise RuntimeError("made-up failure")


@pytest.mark.parametrize("kind", ["totals", "blocks"])
def test_micro_batch_that_fails_is_run_again(spark, scratch, kind, monkeypatch):
    monkeypatch.setattr(ordered, "COMPACT_EVERY", 2)
    # made-up records: key 1 has most of them, and files do not follow seq
    rows = [(i, 1 if i % 4 else i % 3, i * 10) for i in range(1, 60)]
    source, out, state = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    frame = spark.createDataFrame(rows, KEYED_VALUES)
    for part in range(5):
        frame.where(F.col("seq") % 5 == part).coalesce(1).write.mode("append").parquet(source)

    step = ordered.running_totals(out, state) if kind == "totals" else ordered.blocks("key", 4, ["value"], "seq", out, state)
    step = Breaks(step, 4)
    start = lambda: ordered.start_in_order(
        ordered.with_file(spark.readStream.schema(KEYED_VALUES).option("maxFilesPerTrigger", 1).parquet(source)), "seq",
        ordered.file_starts(spark.read.parquet(source), "seq"), step, state, f"{scratch}/ck",
    ).awaitTermination()
    with pytest.raises(StreamingQueryException):
        start()
    start()
    # More files arrive: their rows follow the earlier ones.
    more = spark.createDataFrame([(i, 1, i) for i in range(60, 70)], KEYED_VALUES)
    more.coalesce(1).write.mode("append").parquet(source)
    start()

    if kind == "totals":
        found = spark.read.parquet(out).select("seq", "key", "value", "running_total")
        expected = table_forms.running_total(frame.unionByName(more)).select(found.columns)
    else:
        found = ordered.full_blocks(spark, out, "key LONG, block_no LONG, items ARRAY<STRUCT<seq: LONG, value: LONG>>")
        expected = table_forms.fixed_size_batches(frame.unionByName(more), 4, item_cols=("seq", "value"), lane="key")
        expected = expected.select("key", F.col("batch_no").alias("block_no"), "items")
    assert spark_rows(found) == spark_rows(expected)
    assert found.count() > 10
