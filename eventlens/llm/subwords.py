"""Varied SentencePiece segmentations of texts, which decode to exactly the same texts."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words
from eventlens.llm.encoding import CACHE_SIZE, PartEncoder, room

SPACE = "▁"  # stands for a space in pieces
#: Words whose merges are looked at together; more take more memory.
SLICE = 1 << 15


class Pieces:
    """The vocabulary of a merge-type (BPE) model with byte pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        normal = {n: i for i, n in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}

        self.characters = np.full(0x110000, -1, np.int32)  # the piece of each character
        for name, i in normal.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        self.characters[ord(" ")], self.characters[ord(SPACE)] = self.characters[ord(SPACE)], -1

        # Two neighbours can be merged if they make up a piece; pieces with a higher score go first.
        merges = sorted((normal[n[:i]] * size + normal[n[i:]], p) for n, p in normal.items() for i in range(1, len(n)) if n[:i] in normal and n[i:] in normal)
        self.pairs, self.merged = np.array(merges, np.int64).reshape(-1, 2).T
        rank = np.empty(size, np.int64)
        rank[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
        self.priority = size - rank
        self.size = size

        raw = [n.replace(SPACE, " ").encode() if n in normal else b"" for n in names]
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        self.ends = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        self.text = np.frombuffer(b"".join(raw), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose pieces are ids[bounds[i]:bounds[i + 1]], without the space put before each."""
        starts, lengths = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        before = np.concatenate([[0], np.cumsum(lengths)])
        data = self.text[np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)]
        limits = before[bounds]
        data = np.delete(data, limits[:-1][np.diff(limits) > 0])
        limits = limits - np.concatenate([[0], np.cumsum(np.diff(limits) > 0)])
        return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(data)])


class Lists:
    """Lists of numbers in one array, to which more can be added."""

    def __init__(self, kind: type):
        self.values, self.ends, self.count = np.empty(1 << 14, kind), np.zeros(1 << 14, np.int64), 0

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        ends = self.ends[self.count] + np.cumsum(lengths)
        self.values, self.ends = room(self.values, int(ends[-1])), room(self.ends, self.count + len(lengths) + 1)
        self.values[self.ends[self.count] : ends[-1]] = values
        self.ends[self.count + 1 : self.count + 1 + len(lengths)] = ends
        self.count += len(lengths)

    def keep(self, rows: np.ndarray) -> None:
        """Forget all other lists; those that stay are numbered anew in order."""
        values, lengths = self.take(rows)
        self.values, self.ends, self.count = values, np.concatenate([[0], np.cumsum(lengths)]), len(rows)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some lists in a row, and how many each has."""
        starts, lengths = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        return self.values[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)], lengths


class DropoutEncoder(PartEncoder):
    """Merges characters to pieces, best pair first, but skips some merges.

    Whether a merge is skipped is read off a hash of the seed, the text's own seed, the word's
    place in the text, the place in the word and the piece. So each occurrence of a word varies by
    itself, and a text is always segmented alike, whatever the machine or the order of work.

    What is remembered of a word is its segmentation with no merge skipped and the merges that
    lead there. An occurrence that skips none of those has that segmentation; others are merged anew.
    """

    def __init__(self, path: str, dropout: float, seed: int, cache_size: int = CACHE_SIZE):
        super().__init__(cache_size)
        self._characters, self._merges = Lists(np.uint32), Lists(np.uint32)
        self.pieces, self.seed = Pieces(path), words.mix(np.array([seed % (1 << 64)], np.uint64))
        self.limit = np.uint64(int(dropout * (1 << 32)))

    def _keep(self, parts: np.ndarray) -> None:
        super()._keep(parts)
        if self.limit:
            for lists in (self._characters, self._merges):
                lists.keep(parts)

    @staticmethod
    def _cuts(block: words.Block) -> np.ndarray:
        """As for other encoders, but some pieces end in a carriage return."""
        cuts = PartEncoder._cuts(block)
        return cuts[(block.data[cuts] != 13) | np.isin(cuts, block.offsets)]

    def _marks(self, block: words.Block, cuts: np.ndarray) -> np.ndarray:
        return np.isin(cuts, block.offsets).astype(np.uint64)

    def _encode_parts(self, texts: list[str], marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [" " + t if first else t for t, first in zip(texts, marks.tolist())]
        codes, sizes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.array([len(t) for t in texts])
        ids, lengths, part, merges = self._merge(codes, sizes)
        if self.limit:
            self._characters.add(codes, sizes)
            self._merges.add(merges[np.argsort(part, kind="stable")], np.bincount(part, minlength=len(texts)))
        return ids, lengths

    def _vary(
        self, parts: np.ndarray, block: words.Block, cuts: np.ndarray, seeds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, starts, lengths = super()._vary(parts, block, cuts, seeds)
        if not self.limit:
            return ids, starts, lengths
        text = np.searchsorted(block.offsets, cuts, "right") - 1
        keys = words.mix(words.mix(seeds.astype(np.uint64) + self.seed)[text] + (cuts - block.offsets[text]).astype(np.uint64))
        end = self._ends[self._count]
        found = [ids[:end]]
        for i in range(0, len(parts), SLICE):
            merges, count = self._merges.take(parts[i : i + SLICE])
            occurrence = np.repeat(np.arange(i, i + len(count)), count)
            varied = np.unique(occurrence[self._skipped(keys[occurrence], merges)])
            if len(varied):
                new, sizes = self._merge(*self._characters.take(parts[varied]), keys[varied])[:2]
                starts[varied], lengths[varied] = end + np.cumsum(sizes) - sizes, sizes
                found.append(new)
                end += len(new)
        return np.concatenate(found), starts, lengths

    def _skipped(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        return (words.mix(keys + merges * words.BASE) >> np.uint64(32)) < self.limit

    def _merge(
        self, codes: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Segment words of `sizes` characters: their ids in a row, how many each has, and the word
        and number of each merge. With `keys`, one for each word, some merges are skipped."""
        part = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.pieces.characters[codes]
        piece = np.full(len(ids), -1, np.int64)  # what each symbol and the next make up
        self._join(piece, np.arange(len(ids) - 1), part, place, ids, keys)
        done, merges = [], [(part[:0], np.empty(0, np.uint32))]
        while len(part):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            score = np.where(piece >= 0, self.pieces.priority[piece], 0)
            best = np.repeat(np.maximum.reduceat(score, first), np.diff(first, append=len(part)))
            at = np.flatnonzero((score == best) & (best > 0))
            at = at[np.diff(part[at], prepend=-1) > 0]
            merges.append((part[at], _number(place[at], piece[at])))
            ids[at] = piece[at]
            keep = best > 0
            done.append([x[~keep] for x in (part, place, ids, codes)])
            keep[at + 1] = False
            part, place, ids, codes, piece = (x[keep] for x in (part, place, ids, codes, piece))
            at = np.cumsum(keep)[at] - 1
            self._join(piece, np.concatenate([at, at[at > 0] - 1]), part, place, ids, keys)
        part, place, ids, codes = (np.concatenate(c) for c in zip(*done)) if done else (part, place, ids, codes)
        order = np.argsort(part, kind="stable")
        return *self._with_bytes(part[order], ids[order], codes[order], len(sizes)), *(np.concatenate(c) for c in zip(*merges))

    def _join(
        self, piece: np.ndarray, at: np.ndarray, part: np.ndarray, place: np.ndarray, ids: np.ndarray, keys: np.ndarray | None
    ) -> None:
        """Set the piece that each symbol in `at` can be merged to with the next, or -1."""
        pieces = self.pieces
        piece[at] = -1
        at = at[at < len(ids) - 1]
        at = at[(part[at] == part[at + 1]) & (ids[at] >= 0) & (ids[at + 1] >= 0)]
        pair = ids[at].astype(np.int64) * pieces.size + ids[at + 1]
        entry = np.minimum(np.searchsorted(pieces.pairs, pair), len(pieces.pairs) - 1)
        hit = pieces.pairs[entry] == pair
        at, merged = at[hit], pieces.merged[entry[hit]]
        if keys is not None:
            taken = ~self._skipped(keys[part[at]], _number(place[at], merged))
            at, merged = at[taken], merged[taken]
        piece[at] = merged

    def _with_bytes(self, part: np.ndarray, ids: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their bytes."""
        unknown = np.flatnonzero(ids < 0)
        raw = [chr(c).encode() for c in codes[unknown].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(r) for r in raw]
        out = np.repeat(ids, counts)
        out[np.repeat(ids < 0, counts)] = self.pieces.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return out.astype(np.uint32), np.bincount(part, counts, n).astype(np.int64)


def _number(place: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """A 32-bit hash for the merge to a piece at a place in a word."""
    return (words.mix(place.astype(np.uint64) << np.uint64(32) | piece.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


@functools.lru_cache(maxsize=2)
def dropout_encoder(path: str, dropout: float, seed: int) -> DropoutEncoder:
    return DropoutEncoder(path, dropout, seed)


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Segment documents (doc_id, text): doc_id, text and ids (little-endian unsigned 32-bit).

    With `dropout` 0 each word gets the model's own segmentation; else each merge is skipped
    with that chance. Other seeds give other segmentations. Nothing is normalized, and
    characters without a piece become bytes, so :func:`decode` gives the same text back.

    A null or empty text has no ids. Rows that share a doc_id and text are segmented alike; a
    null doc_id counts as 0. An empty table gives no rows; other columns are left out.
    """

    run = lambda batches: _encoded(batches, dropout_encoder(model, dropout, seed))
    return _texts(docs).mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """All columns of `encoded`, with `decoded`: the text that `ids` stand for."""
    encoded = encoded.drop("decoded")
    run = lambda batches: _decoded(batches, dropout_encoder(model, 0.0, 0).pieces)
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def encode_and_decode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """What :func:`decode` makes of the result of :func:`encode`, by workers that load the model once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, dropout, seed)
        return _decoded(_encoded(batches, encoder), encoder.pieces)

    return _texts(docs).mapInArrow(run, f"{ENCODED}, decoded string")


ENCODED = "doc_id long, text string, ids binary"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _encoded(batches: Iterator[pa.RecordBatch], encoder: DropoutEncoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = pa.compute.fill_null(batch.column(0), 0).to_numpy()
        for first, ids, bounds in encoder.encode(batch.column(1), seeds=seeds):
            n = len(bounds) - 1
            limits = (bounds * 4).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(limits), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*(c.slice(first, n) for c in batch.columns), column], ["doc_id", "text", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = pa.compute.fill_null(batch.column("ids"), b"")
        sizes = pa.compute.binary_length(column).to_numpy().astype(np.int64)
        for rows in np.array_split(np.arange(len(batch)), max(1, int(sizes.sum() >> 22))):
            if not len(rows):
                continue
            part = column.slice(rows[0], len(rows))
            ids = np.frombuffer(b"".join(x.as_buffer() for x in part), "<u4")
            texts = pieces.decode(ids, np.concatenate([[0], np.cumsum(sizes[rows] // 4)]))
            kept = batch.slice(rows[0], len(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, texts], [*batch.schema.names, "decoded"])


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Segment all `documents` with a tenth of the merges skipped, and decode them again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = encode_and_decode(docs, piece_model())
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), same.alias("lossless"))
