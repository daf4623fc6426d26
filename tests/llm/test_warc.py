import base64
import gzip
import hashlib
import os

import pytest

from conftest import data_dir
from eventlens.llm import warc

PAGES = [
    (1, "http://a/ 1", "<p>x</p>"), (2, "http://a/2", "<p>x</p>"), (3, None, None), (4, "http://a/4", ""),
    (5, "http://a/5", "é\r\n\r\n日"), (6, "http://a/6", "<p>x</p>"), (6, "http://a/6", "<p>x</p>"), (None, "u", "<p>x</p>"),
    (2, "http://a/2", "other"), (7, "http://a/7", "y" * 300000), (8, "http://a/8", "y" * 300000),
]


def expected(pages, least_bytes=0):
    payloads = [(p, (h or "").encode()) for p, _, h in pages]
    last = {}
    for page_id, payload in payloads:
        if page_id is not None and len(payload) >= least_bytes:
            last[payload] = max(page_id, last.get(payload, page_id))
    rows = []
    for page_id, payload in payloads:
        target = last.get(payload, page_id) if page_id is not None else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = target != page_id
        rows.append((page_id, len(payload), digest, "revisit" if again else "response", target if again else None))
    return sorted(rows, key=str)


def summary(df):
    return sorted(map(tuple, df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize("least_bytes", [0, 1, 100])
def test_round_trip(spark, scratch, least_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "url AS digest", "1 AS refers_to")
    warc.write_warc(pages.repartition(3), f"{scratch}/a", least_bytes, roll_bytes=200)
    found = warc.read_warc(spark, f"{scratch}/a")
    assert summary(found) == expected(PAGES, least_bytes)
    texts = {r.page_id: bytes(r.html).decode() for r in found.where("record_type = 'response'").collect()}
    assert texts[5] == PAGES[4][2] and texts[8] == PAGES[10][2]
    assert len(os.listdir(f"{scratch}/a")) > 4
    warc.write_warc(pages.repartition(4), f"{scratch}/b", least_bytes, roll_bytes=200)
    read = lambda d: b"".join(gzip.open(f"{scratch}/{d}/{n}").read() for n in sorted(os.listdir(f"{scratch}/{d}")) if n[0] != "." and n.endswith("gz"))
    assert read("a") == read("b")


def test_a_second_run_writes_the_same_files(spark, scratch):
    """With so many pages, of which some ids are far away, that a sample of them would differ."""
    pages = spark.range(40000).selectExpr(
        "IF(id % 9000 = 0, id * 100000000000, id) AS page_id", "concat('http://a/', id) AS url",
        "IF(id % 7 = 0, 'same', repeat(sha1(string(id)), int(id % 13))) AS html",
    )
    nameless = pages.limit(50).selectExpr("CAST(NULL AS long) AS page_id", "url", "html")
    for name, parts in (("a", 3), ("b", 7)):
        warc.write_warc(pages.union(nameless).repartition(parts), f"{scratch}/{name}", roll_bytes=100000)
    files = {name: {f: open(f"{scratch}/{name}/{f}", "rb").read() for f in os.listdir(f"{scratch}/{name}")} for name in "ab"}
    assert files["a"] == files["b"] and len(files["a"]) > 64
    assert warc.read_warc(spark, f"{scratch}/a").count() == 40050


def test_no_pages(spark, scratch):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_warc(spark, scratch).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archived_pages(spark, scale):
    pages = spark.read.parquet(f"{data_dir(scale)}/pages.parquet").select("page_id", "url", "html").collect()
    assert summary(warc.archived_pages(spark, data_dir(scale))) == expected(pages)
