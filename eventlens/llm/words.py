"""Words of whole texts as numpy arrays, read straight from Arrow's string buffers.

A word is a run of bytes other than space and U+0009 to U+000D. Those are ASCII, so words
can be cut in UTF-8 without decoding it. Word sequences are compared by 64-bit hashes:
polynomials over a random byte table, mixed once more. A block of texts is handled at a
time, so memory follows the block size or the longest text, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte; within words separators count as 0, and A to Z may count as a to z.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_EXACT = np.where(_SEPARATOR, np.uint64(0), BYTE_VALUES)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#'()*,-./:;<=>?[]_`{|}"))
_powers = {}


@dataclass
class Block:
    """Texts `first` to `first + len(bounds) - 1` of a column.

    Word i is data[starts[i]:ends[i]]; text t has the words bounds[t] to bounds[t + 1] and
    the bytes offsets[t] to offsets[t + 1].
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """The text of each word, counted from the block's first."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with `fold_case`, A to Z count as a to z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        values = (_FOLDED if fold_case else _EXACT)[self.data]
        values *= powers(BASE, len(values))
        return mix(np.add.reduceat(values, self.starts) * powers(INVERSE, len(values))[self.starts])

    def bare_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends without ASCII punctuation at its ends."""
        starts, ends = self.starts.copy(), self.ends.copy()
        for _ in range(3):
            starts += _PUNCTUATION[self.data[np.minimum(starts, len(self.data) - 1)]] & (starts < ends)
            ends -= _PUNCTUATION[self.data[ends - 1]] & (starts < ends)
        return starts, ends

    def bare_hashes(self) -> np.ndarray:
        """A hash of each word without ASCII punctuation at its ends; A to Z count as a to z."""
        return run_hashes(_FOLDED[self.data], *self.bare_bounds())

    def character_starts(self) -> np.ndarray:
        """Where each character of the block begins, and the block's end."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def stem_hashes(self, letters: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, text) of each bare word and, where a word has more than so many letters, of its
        beginning. A to Z count as a to z."""
        starts, ends = self.bare_bounds()
        filled = ends > starts
        starts, ends, owners = starts[filled], ends[filled], self.owners()[filled]
        places = self.character_starts()
        stops = places[np.minimum(np.searchsorted(places, starts) + letters, len(places) - 1)]
        longer = stops < ends
        hashes = run_hashes(_FOLDED[self.data], np.append(starts, starts[longer]), np.append(ends, stops[longer]))
        return hashes, np.append(owners, owners[longer])


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    found = _powers.get(base)
    if found is None or len(found) < n:
        found = np.full(max(n, BLOCK_BYTES + BLOCK_BYTES // 2), base, np.uint64)
        found[0] = 1
        np.cumprod(found, out=found)
        if n <= 8 * BLOCK_BYTES:
            _powers[base] = found
    return found[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` values, by its first position; runs may cross texts."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, starts, starts + size)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of values from one of `starts` up to its end."""
    weights = powers(BASE, len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * weights[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(hashes) + 1)[starts])


def shingles(block: Block, size: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of the distinct runs of `size` words of each text, in order of texts. A text
    with fewer words is one run, and one without words has none."""
    hashes = block.hashes(fold_case)
    owners = block.owners()
    starts = np.flatnonzero(owners[: max(0, len(owners) - size + 1)] == owners[size - 1 :])
    short = np.flatnonzero((np.diff(block.bounds) > 0) & (np.diff(block.bounds) < size))
    begin = np.concatenate([starts, block.bounds[short]])
    end = np.concatenate([starts + size, block.bounds[short + 1]])
    found, owners = run_hashes(hashes, begin, end), owners[begin]
    if len(short):
        order = np.argsort(owners, kind="stable")
        found, owners = found[order], owners[order]
    new = ~pd.Series(mix(found + owners.astype(np.uint64) * BASE)).duplicated().to_numpy()
    return found[new], owners[new]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; nulls are empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets.astype(np.int64)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts, of about `block_bytes` each."""
    data, offsets = string_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield _block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray) -> Block:
    inside = ~_SEPARATOR[data]
    before = np.concatenate([[False], inside])
    before[offsets] = False
    after = np.concatenate([inside, [False]])
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Block(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))
