"""Web pages as WARC 1.1 archives: sharded, rolled by size, the same bytes on every run."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.files import new_file, read_file, resolved
from eventlens.llm.tables import stored
from eventlens.session import run_dir


#: A table is written as so many shards, or more if one would hold more bytes than this.
SHARDS, SHARD_BYTES = 64, 1 << 29
#: About what a record takes besides its payload.
HEAD_BYTES = 512


def repeated_payloads(digests: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of the pages (page_id, digest, bytes) whose payload a page with
    a larger id has too. Each task sums up a digest before it sends it."""
    digests = digests.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    last = last.where("least < refers_to").drop("least")
    return digests.join(last, "digest").where("page_id < refers_to").distinct()


def _place(column: str, edges: np.ndarray) -> Column:
    """How many of the sorted `edges` are at or below a value of `column`."""

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(np.int64), "right").astype(np.int32))

    return place(F.col(column))


def shard_edges(sizes: DataFrame, shards: int = SHARDS, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """The least page_id of each shard but the first, for pages (page_id, bytes).

    Bytes are summed up by ranges of ids. Ranges with more than a shard holds are cut, and sums
    taken again, down to single ids. The sums are exact, so equal pages give equal shards
    however the table is stored. The driver sees a few sums for each shard, and no pages.
    """
    sizes = sizes.select("page_id", (F.col("bytes") + HEAD_BYTES).alias("n"))
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("n")).first()
    if low is None:
        return np.empty(0, np.int64)
    limit, starts, sums = min(shard_bytes, -(-total // shards)), [low], {1: total}
    while True:
        cut = []
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], high + 1])):
            n = sums.get(i + 1, 0)
            pieces = min(end - start, 4 * -(-n // limit)) if n > limit else 1
            cut += [start + (end - start) * j // pieces for j in range(pieces)]
        if len(cut) == len(starts):
            break
        starts = cut
        sums = dict(sizes.groupBy(_place("page_id", np.array(starts, np.int64))).agg(F.sum("n")).collect())
    edges, filled = [], 0
    for i, start in enumerate(starts):
        n = sums.get(i + 1, 0)
        if filled and filled + n > limit:
            edges.append(start)
            filled = 0
        filled += n
    return np.array(edges, np.int64)


def write_warc(
    pages: DataFrame, folder: str, least_bytes: int = 0, roll_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each page (page_id, url, html) under `folder`.

    Of pages with the same payload of at least `least_bytes`, the one with the largest id is
    a ``response`` and the others are ``revisit`` records that refer to it. Pages are cut into
    shards of about equal size by ranges of page_id, in which records stand in order of
    page_id. A shard is written as files of gzip members, one to a record, with a new file
    begun once one has `roll_bytes`. Shards follow from exact sums, lengths and digests are
    worked out anew, and `date` is fixed, so a second run writes the same files, byte for byte.
    ``manifest.json``, written last, lists the files.

    A null page or url is an empty one. Pages without an id are responses and stand first,
    dealt to shards by their contents. Rows that share an id get a record each. An empty table
    gives a manifest without files. Other columns are left out.
    """
    folder = resolved(pages.sparkSession, folder)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    sizes = stored(pages.select("page_id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("bytes")), "digests")
    edges = shard_edges(sizes.where("page_id IS NOT NULL"))
    nameless = sizes.where("page_id IS NULL").agg(F.coalesce(F.sum(F.col("bytes") + HEAD_BYTES), F.lit(0))).first()[0]
    nameless = -(-nameless // SHARD_BYTES)  # shards of pages without an id
    # What a page refers to is sorted right before the page, so the pages are shuffled once.
    nothing = F.lit(None)
    rows = pages.select("*", nothing.cast("binary").alias("digest"), nothing.cast("long").alias("refers_to")).unionByName(
        repeated_payloads(sizes, least_bytes), allowMissingColumns=True
    )
    own = F.pmod(F.xxhash64("url", "html"), F.lit(max(1, nameless))).cast("int")
    known = _place("known", edges) + F.lit(nameless).cast("int")
    rows = rows.withColumn("known", F.coalesce("page_id", F.lit(0)))
    rows = rows.withColumn("shard", F.when(F.col("page_id").isNull(), own).otherwise(known)).drop("known")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = []
        for shard, records in groupby(_records(batches, date), itemgetter(0)):
            part, member = 0, next(records, None)
            while member is not None:
                name, size, count = f"{shard:06d}-{part:06d}.warc.gz", 0, 0
                with new_file(f"{folder}/{name}") as out:
                    while member is not None and (size < roll_bytes or not count):
                        out.write(member[1])
                        size, count = size + len(member[1]), count + 1
                        member = next(records, None)
                files.append({"name": name, "bytes": size, "records": count})
                part += 1
        yield pa.RecordBatch.from_pylist(files, pa.schema([("name", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    listed = (
        rows.repartitionById(nameless + len(edges) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("html").isNotNull(), "url", "html")
        .mapInArrow(run, "name string, bytes long, records long")
        .collect()  # a row for each file
    )
    with new_file(f"{folder}/manifest.json") as out:
        out.write(json.dumps({"files": [r.asDict() for r in sorted(listed)]}).encode())


def _records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple[int, bytes]]:
    """(shard, compressed record) of sorted rows, where rows without a page say what the next ones refer to."""
    current, targets = None, {}
    for batch in batches:
        for page_id, url, html, digest, refers_to, shard in zip(*(c for c in batch.columns)):
            page_id = page_id.as_py()
            if page_id != current:
                current, targets = page_id, {}
            if not html.is_valid:
                targets[digest.as_py()] = refers_to.as_py()
                continue
            payload = html.as_buffer().to_pybytes()
            target = targets.get(hashlib.sha1(payload).digest()) if targets else None
            yield shard.as_py(), record(page_id, url.as_py(), payload, target, date)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with `payload`, or a revisit of the record `refers_to`."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(archive: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of a file."""
    at, view = 0, memoryview(archive)
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = view[at : at + (1 << 16)]
            if not len(chunk):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        text, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
        yield fields, block[: int(fields["Content-Length"])]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that `folder`'s manifest lists: page_id, url, html (null for
    revisits), payload_bytes, payload_digest, record_type, refers_to. Digests are checked."""
    folder = resolved(spark, folder)
    files = json.loads(read_file(f"{folder}/manifest.json").to_pybytes())["files"]
    schema = (
        "page_id long, url string, html binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long"
    )
    names = [f["name"] for f in files]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, size = [], 0
            for fields, block in parse(read_file(f"{folder}/{names[number]}")):
                rows.append(_row(fields, block))
                size += len(block)
                if size >= 1 << 24:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(run, schema)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    if fields["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda field: int(fields[field][10:-1]) if fields.get(field, "<urn:page:>") != "<urn:page:>" else None
    return (
        number("WARC-Record-ID"), fields["WARC-Target-URI"], None if revisit else payload,
        int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        fields["WARC-Type"], number("WARC-Refers-To"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive `pages`, read the archives back, and list what each record holds."""
    out = run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return read_warc(spark, out).drop("url", "html")
