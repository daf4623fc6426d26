"""Streams equal their table forms, across micro-batches and across a stop and restart
from the checkpoint. Input files are made up for the tests; each file is one micro-batch."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.operators import parse
from eventlens.sinks.parsed import malformed_lines, typed_rows
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.tables import BEHAVIOR_EVENTS, WORD_LINES
from eventlens.streaming import jobs
from eventlens.streaming.ordered import with_file

_T0 = 1_700_000_000


def _write(folder, index, table):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (_T0 + index, _T0 + index))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(query):
    query.awaitTermination()


def test_word_counts_survive_restart(spark, scratch):
    lines = [(1, "a,b,a"), (2, "a,,b,,"), (3, None), (4, ",,"), (5, ""), (6, "b, b")]
    table = pa.table({"seq": pa.array([s for s, _ in lines], pa.int64()),
                      "line": pa.array([t for _, t in lines], pa.string())})
    src, ck = f"{scratch}/in", f"{scratch}/ck"
    log = UpsertLog(f"{scratch}/counts", ["word"])
    _write(src, 0, table.slice(0, 2))
    _run(jobs.start_word_count(parse.tokenize(_stream(spark, src, WORD_LINES)), log, ck, compact_every=2))
    _write(src, 1, table.slice(2, 2))
    _write(src, 2, table.slice(4))
    _run(jobs.start_word_count(parse.tokenize(_stream(spark, src, WORD_LINES)), log, ck, compact_every=2))
    assert log._base(spark) > 0
    got = {r.word: r.cnt for r in log.read(spark).collect()}
    assert got == {"a": 3, "b": 3, "": 2, " b": 1}


def _events(rows):
    n = len(rows)
    return pa.table({
        "seq": pa.array(list(range(n)), pa.int64()),
        "user_id": pa.array([u for _, u in rows], pa.int64()),
        "product_id": pa.array([1] * n, pa.int64()),
        "category_id": pa.array([1] * n, pa.int64()),
        "behavior": pa.array(["P"] * n, pa.string()),
        "ts": pa.array([dt.datetime.fromtimestamp(t, dt.timezone.utc) for t, _ in rows], pa.timestamp("us", "UTC")),
        "session_id": pa.array(["s"] * n, pa.string()),
    })


LATE_BATCHES = [
    [(100, 1), (200, 2), (3000, 1)],
    [(3001, 2)],
    [(150, 3)],     # behind the watermark, window still open: counted
    [(3700, 1)],    # moves the watermark past 3600
    [(3701, 1)],    # spacer
    [(160, 4)],     # window closed: dropped
    [(20000, 9)],   # sentinel
]


def test_windowed_distinct_stream_drops_rows_of_closed_windows(spark, scratch):
    src = f"{scratch}/in"
    for i, rows in enumerate(LATE_BATCHES):
        _write(src, i, _events(rows))
    events = _stream(spark, src, BEHAVIOR_EVENTS)
    _run(jobs.start_append(jobs.windowed_distinct_stream(events), f"{scratch}/out", f"{scratch}/ck"))
    got = {r.window_end: r.uv for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"1970-01-01 01:00:00.0": 3, "1970-01-01 02:00:00.0": 1}

    counts = jobs.windowed_count_stream(_stream(spark, src, BEHAVIOR_EVENTS))
    _run(jobs.start_append(counts, f"{scratch}/out2", f"{scratch}/ck2"))
    got = {r.window_end_ms: r.cnt for r in spark.read.parquet(f"{scratch}/out2").collect()}
    assert got == {3_600_000: 5, 7_200_000: 2}


def test_bitmap_state_by_offset_and_by_chunk(spark, scratch):
    src = f"{scratch}/in"
    # users 104502 and 4250050 share a bitmap position
    for i, rows in enumerate([[(1, 104502), (2, 4250050), (3, 7)], [(4, 7), (3700, 8)], [(9000, 9)], [(9001, 9)]]):
        _write(src, i, _events(rows))
    for chunks in (False, True):
        counts = jobs.bitmap_distinct_stream(_stream(spark, src, BEHAVIOR_EVENTS), chunks=chunks)
        _run(jobs.start_append(counts, f"{scratch}/out{chunks}", f"{scratch}/ck{chunks}"))
        found = {r.window_end: r.uv for r in spark.read.parquet(f"{scratch}/out{chunks}").collect()}
        assert found == {"1970-01-01 01:00:00.0": 2, "1970-01-01 02:00:00.0": 1}


def test_live_visitor_table_is_replay_safe(spark, scratch):
    src = f"{scratch}/in"
    for i, rows in enumerate(LATE_BATCHES[:4]):
        _write(src, i, _events(rows))
    log = UpsertLog(f"{scratch}/counts", ["window_end"])
    views = _stream(spark, src, BEHAVIOR_EVENTS)
    _run(jobs.start_live_visitors(views, log, f"{scratch}/ck"))
    first = {r.window_end: r.uv for r in log.read(spark).collect()}
    assert first == {"1970-01-01 01:00:00.0": 3, "1970-01-01 02:00:00.0": 1}
    # writing a version again leaves the table as it was
    log.write(log.read(spark).where("window_end = '1970-01-01 01:00:00.0'"), 1)
    assert {r.window_end: r.uv for r in log.read(spark).collect()} == first


def test_parse_stream_quarantines_each_line_once(spark, scratch):
    lines = [(1, "f", "1,10,100,P,1511658000,s1"), (2, "f", "bad"), (3, "g", "2,10,100,B,1511658001,s2"),
             (4, "g", "")]
    table = pa.table({"line_id": pa.array([r[0] for r in lines], pa.int64()),
                      "file_name": pa.array([r[1] for r in lines]), "line": pa.array([r[2] for r in lines])})
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    schema = "line_id long, file_name string, line string"
    _write(src, 0, table.slice(0, 2))
    _run(jobs.start_parse(_stream(spark, src, schema), "behavior", out, ck))
    _write(src, 1, table.slice(2))
    _run(jobs.start_parse(_stream(spark, src, schema), "behavior", out, ck))
    assert sorted(r.line_id for r in typed_rows(spark, out, "behavior").collect()) == [1, 3]
    assert sorted(tuple(r) for r in malformed_lines(spark, out, "behavior").collect()) == [(2, "f", "bad"), (4, "g", "")]



ACCESS = [
    "192.0.2.1 - - 17/05/2015:10:05:00 +0000 GET /a",
    "192.0.2.2 - - 17/05/2015:10:05:01 +0000 GET /b",
    "192.0.2.3 - - 17/05/2015:10:05:04 +0000 POST /b",
    "192.0.2.1 - - 17/05/2015:10:05:05 +0000 GET /c",
    "192.0.2.2 - - 17/05/2015:10:05:07 +0000 GET /d",
    "not a request line",
    "192.0.2.3 - - 17/05/2015:10:05:09 +0000 GET /c",
    "192.0.2.9 - - 17/05/2015:11:00:00 +0000 GET /z",
]


def test_rendered_lines_stream_to_text_files(spark, scratch):
    src = f"{scratch}/in"
    _write(src, 0, _events(LATE_BATCHES[0]))
    _write(src, 1, _events(LATE_BATCHES[1]))
    _run(jobs.start_text_lines(_stream(spark, src, BEHAVIOR_EVENTS), f"{scratch}/text", f"{scratch}/ck"))
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/text").collect())
    assert len(lines) == 4
    assert lines[0].startswith("UserBehavior{userId=1, productId=1, categoryId=1, behavior='P', timeStamp=")


def test_streamed_file_that_lacks_a_column_fails(spark, scratch):
    src, ck = f"{scratch}/in", f"{scratch}/ck"
    start = lambda: _run(jobs.start_records(with_file(_stream(spark, src, BEHAVIOR_EVENTS)), BEHAVIOR_EVENTS, f"{scratch}/out", ck))
    _write(src, 0, _events(LATE_BATCHES[0]))
    start()
    _write(src, 1, _events(LATE_BATCHES[1]).drop_columns(["session_id"]))
    with pytest.raises(StreamingQueryException, match="do not match the declared schema"):
        start()
    assert spark.read.parquet(f"{scratch}/out").count() == 3
