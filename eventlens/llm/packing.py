"""Pack documents into training sequences of equal length by multiway differencing."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.encoding import encoder

#: Tokens that are packed together: 256 sequences of 2048.
GROUP_TOKENS = 1 << 19


def balance(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Split `lengths` into `windows` groups of near-equal sums: (group of each, sums).

    Karmarkar-Karp: every length starts as a partial partition of its own. The two partial
    partitions with the largest spread between their groups are merged, the fullest groups
    of one with the emptiest of the other, until one is left.
    """
    n = len(lengths)
    joined = np.full((2 * n + windows * 64, 2), -1, np.int64)  # groups merged into group n + i
    used = 0
    heap = [(-int(x), i, np.array([x], np.int64), np.array([i])) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    turn = n
    while len(heap) > 1:
        _, _, sums, groups = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        both = len(sums) + len(more) - windows
        if both > 0:  # sums are in falling order, so the smallest of each stand last
            met = slice(len(sums) - both, None)
            joined = joined if used + both <= len(joined) else np.concatenate([joined, np.full_like(joined, -1)])
            joined[used : used + both] = np.stack([groups[met], others[::-1][:both]], 1)
            mixed = sums[met] + more[::-1][:both]
            sums = np.concatenate([sums[:-both], mixed, more[: len(more) - both]])
            groups = np.concatenate([groups[:-both], np.arange(n + used, n + used + both), others[: len(others) - both]])
            used += both
        else:
            sums, groups = np.concatenate([sums, more]), np.concatenate([groups, others])
        order = np.argsort(-sums, kind="stable")
        sums, groups = sums[order], groups[order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (-int(sums[0] - least), turn, sums, groups))
        turn += 1
    _, _, sums, groups = heap[0]
    owner = np.full(n + used, -1, np.int64)
    owner[groups] = np.arange(len(groups))
    for i in range(used - 1, -1, -1):  # a merged group was made after its parts
        owner[joined[i]] = owner[n + i]
    return owner[:n], sums


def fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each length, with no window above `capacity`: the fewest windows that
    could hold all are tried first, then one more while any of them is too full."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        owner, sums = balance(lengths, windows)
        if sums[0] <= capacity:
            return owner
        windows += max(1, windows // 200)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, piece: int = 512,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Encode documents and deal their tokens out to sequences of at most `capacity`.

    Returns a row per piece of a document: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset in the
    sequence. Each id of a document, with `end_id` behind the last, lies in one piece.

    Full sequences are cut off a long document first; what is left is cut into pieces of at
    most `piece` tokens, which are packed about 500,000 tokens at a time. That happens where
    the text is read: nothing is shuffled, and the only sequences that may stay part empty by
    more than a few tokens are the last ones of each task.

    A null or empty text is `end_id` alone. Rows that repeat, or share an id or have none,
    are documents of their own. An empty table gives no rows; other columns are left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        next_id = TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for batch in batches:
            for first, ids, bounds in encode(batch.column(1), end_id):
                rows = _pieces(ids, bounds, capacity, piece)
                held.append((rows, ids, batch.column(0).slice(first, len(bounds) - 1)))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    for out, next_id in _packed(held, capacity, next_id):
                        yield out
                    held, tokens = [], 0
        for out, next_id in _packed(held, capacity, next_id):
            yield out

    return docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(run, schema)


def _pieces(ids: np.ndarray, bounds: np.ndarray, capacity: int, piece: int) -> np.ndarray:
    """Rows of (text, first id in the block, start in the text, length, ids of the text)."""
    sizes = np.diff(bounds)
    full, rest = sizes // capacity, -(-(sizes % capacity) // piece)
    count = full + rest
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    whole = np.minimum(nth, full[text])
    start = whole * capacity + (nth - whole) * piece
    length = np.where(nth < full[text], capacity, np.minimum(piece, sizes[text] - start))
    return np.stack([text, bounds[text] + start, start, length, sizes[text]], 1)


def _packed(held: list, capacity: int, next_id: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Pack the held pieces, GROUP_TOKENS at a time, and number the sequences from next_id."""
    if not held:
        return
    rows = np.concatenate([rows for rows, _, _ in held])
    ids = np.concatenate([ids for _, ids, _ in held])
    names = pa.concat_arrays([names for _, _, names in held])
    shift = np.cumsum([0] + [len(ids) for _, ids, _ in held])[:-1], np.cumsum([0] + [len(n) for _, _, n in held])[:-1]
    count = [len(rows) for rows, _, _ in held]
    rows[:, 1] += np.repeat(shift[0], count)
    rows[:, 0] += np.repeat(shift[1], count)
    cut = np.searchsorted(np.cumsum(rows[:, 3]), np.arange(GROUP_TOKENS, len(ids), GROUP_TOKENS))
    for part in np.split(rows, cut):
        if not len(part):
            continue
        alone = part[:, 3] == capacity
        sequence = np.empty(len(part), np.int64)
        sequence[alone] = np.arange(alone.sum())
        if not alone.all():
            sequence[~alone] = alone.sum() + fit(part[~alone, 3], capacity)
        part, sequence = (x[np.argsort(sequence, kind="stable")] for x in (part, sequence))
        ends = np.cumsum(part[:, 3])
        new = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        begun = np.maximum.accumulate(np.where(new, ends - part[:, 3], 0))
        data = ids[np.arange(ends[-1]) + np.repeat(part[:, 1] - ends + part[:, 3], part[:, 3])]
        limits = np.concatenate([[0], ends * 4]).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(limits), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(part[:, 0])), pa.array(part[:, 2]), pa.array(part[:, 3]), column,
             pa.array(part[:, 4]), pa.array(next_id + sequence), pa.array(ends - part[:, 3] - begun)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        ), next_id + int(sequence[-1]) + 1
        next_id += int(sequence[-1]) + 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token of `documents` lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, word_tokenizer(), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
