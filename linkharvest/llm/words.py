"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, LF, VT, FF and CR; these are ASCII, so cutting at
bytes equals cutting at characters. Words are named by 64-bit hashes that are the same in every
process. Texts are taken in blocks of a megabyte, which bounds a task's memory however many
rows an Arrow batch holds; a single longer text forms a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_WORD = 64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Texts ``first .. first + rows - 1`` of a column. ``offsets`` bounds each text in ``data``;
    ``starts`` and ``ends`` bound the words; text ``i`` has the words ``cuts[i] .. cuts[i + 1] - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Iterator[Block]:
    """The column's texts in blocks; null counts as empty. ``lower`` turns A-Z into a-z; ``between``
    says which ASCII characters part words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        yield _block(first, LOWER[part] if lower else part, bounds[first : last + 1] - bounds[first], between)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Block:
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # a text's first and last byte bound a word even where the neighbouring text touches it
    own = offsets[:-1][np.diff(offsets) > 0]
    opens[own] = inside[own]
    own = offsets[1:][np.diff(offsets) > 0] - 1
    closes[own] = inside[own]
    starts = np.flatnonzero(opens)
    return Block(first, data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) * _M1 + _M3)
    live = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    at, left = starts[live], length[live]
    while len(live):
        out[live] = mix((out[live] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)])) * _M1)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, "<u8")[0]
    return out


def word_hashes(block: Block) -> np.ndarray:
    return span_hashes(block.data, block.starts, block.ends)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring values; runs may cross texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        total = total * _M1 + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, hashes)``: the sorted distinct hashes of each text's runs of ``n`` words, A-Z taken
    as a-z. A text with fewer words gives one hash for all of them, one without words none."""
    for block in blocks(column, lower=True):
        words = word_hashes(block)
        runs = window_hashes(words, n)
        for i, (a, z) in enumerate(zip(block.cuts.tolist(), block.cuts[1:].tolist())):
            if z - a >= n:
                own = np.sort(runs[a : z - n + 1])
                yield block.first + i, own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif z > a:
                yield block.first + i, mix(window_hashes(words[a:z], z - a) + np.uint64(z - a))
            else:
                yield block.first + i, np.zeros(0, np.uint64)
