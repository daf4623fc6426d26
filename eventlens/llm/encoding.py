"""Fast exact encoding of whole texts with a tokenizer of the `tokenizers` library.

Texts are cut where a word ends and white space follows. No rule of the supported
tokenizers (byte-level BPE, and BPE with word ends) looks back across such a place, so the
ids of a text are those of its parts in a row. Each worker encodes a part once and then
looks it up by its 64-bit hash; running text repeats most of its words.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from eventlens.llm import words

#: Parts that a worker remembers at a time.
CACHE_SIZE = 1_500_000
BLOCK_BYTES = 2 << 20
#: Parts that are encoded at a time.
SLICE = 1 << 15

#: White space outside ASCII in UTF-8. Texts that hold any are encoded in one piece.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80"
)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)


class PartEncoder:
    """Encodes texts part by part; subclasses say how a part is encoded."""

    def __init__(self, cache_size: int = CACHE_SIZE):
        self.cache_size = cache_size
        self._hashes = np.empty(0, np.uint64)  # of all parts, in order
        self._numbers = np.empty(0, np.int32)  # the part of each hash
        self._used = np.empty(1 << 14, np.int32)  # the block that last had part i
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)  # part i has the ids _ends[i] to _ends[i + 1]
        self._count = self._block = 0

    def _keep(self, parts: np.ndarray) -> None:
        """Forget all other parts; those that stay are numbered anew in order."""
        starts, lengths = self._ends[parts], self._ends[parts + 1] - self._ends[parts]
        ends = np.cumsum(lengths)
        self._ids = self._ids[np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)]
        self._ends, self._used, self._count = np.concatenate([[0], ends]), self._used[parts], len(parts)
        numbers = np.full(len(self._numbers), -1, np.int32)
        numbers[parts] = np.arange(len(parts))
        numbers = numbers[self._numbers]
        self._hashes, self._numbers = self._hashes[numbers >= 0], numbers[numbers >= 0]

    def encode(
        self, column: pa.Array, end_id: int | None = None, seeds: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode a string column, in blocks of (first row, ids, bounds).

        Text first + i has the ids bounds[i] to bounds[i + 1], with `end_id`, if given, behind
        the last. Nulls are empty texts. `seeds` has a number for each text, for encoders whose
        result varies.
        """
        for block in words.blocks(column, BLOCK_BYTES):
            ids, bounds = self._encode(block, None if seeds is None else seeds[block.first : block.first + len(block)])
            if end_id is not None:
                ids, bounds = np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
            yield block.first, ids, bounds

    def _marks(self, block: words.Block, cuts: np.ndarray) -> np.ndarray | None:
        """What else than its bytes decides on what is remembered of each part."""
        return None

    def _vary(
        self, parts: np.ndarray, block: words.Block, cuts: np.ndarray, seeds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, lengths): the part at cuts[i], which is number parts[i] in the cache, has
        lengths[i] ids from starts[i] on."""
        return self._ids, self._ends[parts], self._ends[parts + 1] - self._ends[parts]

    def _encode_parts(self, texts: list[str], marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some parts in a row, and how many each has."""
        raise NotImplementedError

    def _encode(self, block: words.Block, seeds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        cuts = self._cuts(block)
        if not len(cuts):
            return np.empty(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        size = len(block.data)
        values = words.BYTE_VALUES[block.data] * words.powers(words.BASE, size)
        hashes = words.mix(np.add.reduceat(values, cuts) * words.powers(words.INVERSE, size)[cuts])
        marks = self._marks(block, cuts)
        if marks is not None:
            hashes = words.mix(hashes + marks.astype(np.uint64) * words.BASE)
        parts = self._look_up(block.data, np.append(cuts, size), hashes, marks)

        ids, starts, lengths = self._vary(parts, block, cuts, seeds)
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)]
        return ids, before[np.searchsorted(cuts, block.offsets)]

    @staticmethod
    def _cuts(block: words.Block) -> np.ndarray:
        """Where parts begin: at each text, and behind each word that white space follows."""
        size = len(block.data)
        cut = np.zeros(size + 1, bool)
        cut[block.ends] = True
        whole = {int(np.searchsorted(block.offsets, m.start(), "right")) - 1 for m in _WIDE_SPACE.finditer(block.data)}
        for text in whole:
            cut[block.offsets[text] : block.offsets[text + 1]] = False
        cut[block.offsets] = True
        return np.flatnonzero(cut[:size])

    def _look_up(self, data: np.ndarray, cuts: np.ndarray, hashes: np.ndarray, marks: np.ndarray | None) -> np.ndarray:
        """The number of each part in the cache, after encoding those that are new."""
        codes, distinct = pd.factorize(hashes)
        self._block += 1
        numbers = self._find(distinct)
        known, new = len(self._hashes), np.count_nonzero(numbers < 0)
        if known and known + new > self.cache_size:
            # Keep the half that was used last, and all that this block has.
            last = np.partition(self._used[:known], known // 2)[known // 2]
            self._keep(np.flatnonzero(self._used[:known] >= last))
            numbers = self._find(distinct)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            for i in range(0, len(new), SLICE):
                part = new[i : i + SLICE]
                at = first[part]
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())]
                numbers[part] = self._add(*self._encode_parts(texts, None if marks is None else marks[at]))
            order = new[np.argsort(distinct[new])]
            at = np.searchsorted(self._hashes, distinct[order])
            self._hashes, self._numbers = (np.insert(x, at, y[order]) for x, y in ((self._hashes, distinct), (self._numbers, numbers)))
        return numbers[codes]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each part that is known, else -1."""
        numbers = np.full(len(hashes), -1, np.int64)
        if len(self._hashes):
            order = np.argsort(hashes)  # neighbours are looked up in neighbouring memory
            at = np.minimum(np.searchsorted(self._hashes, hashes[order]), len(self._hashes) - 1)
            hit = self._hashes[at] == hashes[order]
            numbers[order[hit]] = self._numbers[at[hit]]
            self._used[numbers[order[hit]]] = self._block
        return numbers

    def _add(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        known, self._count = self._count, self._count + len(lengths)
        ends = self._ends[known] + np.cumsum(lengths)
        self._ends, self._used = room(self._ends, self._count + 1), room(self._used, self._count)
        self._ids = room(self._ids, int(ends[-1]))
        self._ids[self._ends[known] : ends[-1]] = ids
        self._ends[known + 1 : self._count + 1] = ends
        self._used[known : self._count] = self._block
        return np.arange(known, self._count)


class Encoder(PartEncoder):
    """Gives what the tokenizer in a file of the `tokenizers` library gives."""

    def __init__(self, path: str, cache_size: int = CACHE_SIZE):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the machine already
        from tokenizers import Tokenizer

        super().__init__(cache_size)
        self.tokenizer = Tokenizer.from_file(path)

    def _encode_parts(self, texts: list[str], marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((i for x in lists for i in x), np.uint32), np.array([len(x) for x in lists])


def room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.empty(max(size - len(array), len(array)), array.dtype)])
