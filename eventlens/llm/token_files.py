"""Token ids of a corpus as flat binary files that a training job can map into memory.

A folder holds, for each shard s of the documents in order of their ids:

- ``s.tokens``: the ids of all its documents in a row, as little-endian unsigned integers
  of 16 bits, or 32 where the vocabulary needs them;
- ``s.offsets``: little-endian 64-bit integers, one more than documents: where each one
  begins in the shard, and the shard's end;
- ``s.documents``: the documents' ids, as an Arrow file.

``manifest.json`` is written last. It names the width of the ids and, for each shard, its
documents, its tokens and its base, which is the number of tokens in all earlier shards.
A folder without a manifest is incomplete.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.encoding import encoder
from eventlens.llm.files import new_file, read_file, resolved
from eventlens.session import run_dir


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> dict:
    """Encode documents into token files under `folder` and return the manifest.

    Documents are dealt out by ranges of their ids, so shards follow one another in
    ascending order; ``spark.sql.shuffle.partitions`` sets how many there are. A null or
    empty text is `end_id` alone. Documents without an id come first; those that share one
    stand side by side, in order of their texts. An empty table gives a manifest without
    shards.
    """
    folder = resolved(docs.sparkSession, folder)
    kind = docs.schema[id_column].dataType
    dtype = np.dtype("<u2" if _largest_id(tokenizer, end_id) < 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        shard = TaskContext.get().partitionId()
        names, offsets, total = [], [np.zeros(1, "<i8")], 0
        with new_file(f"{folder}/{shard:06d}.tokens") as out:
            for batch in batches:
                names.append(batch.column(0))
                for _, ids, bounds in encode(batch.column(1), end_id):
                    out.write(ids.astype(dtype))
                    offsets.append((bounds[1:] + total).astype("<i8"))
                    total += len(ids)
        with new_file(f"{folder}/{shard:06d}.offsets") as out:
            out.write(np.concatenate(offsets))
        table = pa.Table.from_arrays([pa.chunked_array(names)] if names else [pa.array([])], ["doc_id"])
        with new_file(f"{folder}/{shard:06d}.documents") as out, pa.ipc.new_file(out, table.schema) as arrow:
            arrow.write_table(table)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "documents": [len(table)], "tokens": [total]})

    rows = (
        docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange(id_column)
        .sortWithinPartitions(id_column, "text")
        .mapInArrow(run, "shard long, documents long, tokens long")
        .collect()  # a row for each shard
    )
    shards = [r.asDict() for r in sorted(rows) if r.documents]
    for shard, base in zip(shards, accumulate((s["tokens"] for s in shards), initial=0)):
        shard["base"] = base
    manifest = {"dtype": dtype.str, "id_type": kind.simpleString(), "shards": shards}
    with new_file(f"{folder}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def _largest_id(tokenizer: str, end_id: int) -> int:
    return max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) - 1


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (tokens of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit), one task for each shard."""
    folder = resolved(spark, folder)
    manifest = json.loads(read_file(f"{folder}/manifest.json").to_pybytes())
    shards, dtype = manifest["shards"], manifest["dtype"]
    schema = f"doc_id {manifest['id_type']}, start long, n_tokens long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            shard = shards[number]
            path = f"{folder}/{shard['shard']:06d}"
            tokens = np.frombuffer(read_file(f"{path}.tokens"), dtype)
            offsets = np.frombuffer(read_file(f"{path}.offsets"), "<i8")
            names = pa.ipc.open_file(read_file(f"{path}.documents")).read_all()["doc_id"].combine_chunks()
            first = 0
            while first < len(names):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
                ends = offsets[first : last + 1]
                data = tokens[ends[0] : ends[-1]].astype("<u4")
                limits = ((ends - ends[0]) * 4).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(limits), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [names.slice(first, last - first), pa.array(shard["base"] + ends[:-1]), pa.array(np.diff(ends)), ids],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(run, schema)


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write `documents` as token files, read them back, and give each document's place in
    them with a checksum of its ids."""
    out = run_dir(spark, "token-files")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), out, byte_tokenizer(), end_id=2)
    return read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
