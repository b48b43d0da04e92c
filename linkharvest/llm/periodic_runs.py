"""Stretches of a text that repeat with a short period, found on a grammar of its words.

The words of each text are compressed by pairing (Re-Pair): neighbours that recur often are named by
one symbol, again and again, until no pair of symbols recurs. What remains is joined by halves into
one tree. A repeating stretch crosses the middle of the smallest symbol that holds it whole, so each
distinct symbol is searched once, around its middle only, and its finds are copied to every place
that the symbol stands for. Of finds that overlap with one period, only the longest is whole.

All steps are made with numpy on blocks of texts; a single long text forms a block of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkharvest.llm.session import prepare
from linkharvest.llm.words import Block, blocks, mix, word_hashes

#: a run has at least this many words, and at least this many periods
MIN_WORDS, MIN_PERIODS = 6, 4
#: how many (symbol, period) candidates are tested at once
CHUNK = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _recurring(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs, less one."""
    order = np.argsort(keys)
    edges = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    sizes = np.diff(np.append(edges, len(keys)))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(sizes - 1, sizes)
    return out


def pair_up(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The places where the last symbols start, and ``(symbol, start, middle, end)`` of every symbol
    that stands for a recurring pair, at each of its places.

    In each sweep a pair is replaced where it recurs more often, within its text, than the pairs that
    overlap it.
    """
    n = len(words)
    symbols, starts = words, np.arange(n)
    live = np.ones(max(n - 1, 0), bool)  # pairs that may recur
    found = []
    while live.any():
        at = np.flatnonzero(live & (text_of[starts[:-1]] == text_of[starts[1:]]))
        if not len(at):
            break
        names = mix(symbols[at] * _BASE + mix(symbols[at + 1] + _OTHER))
        keys = mix(names + text_of[starts[at]].astype(np.uint64) * _OTHER)
        often = _recurring(keys)
        at, names, keys, often = (x[often > 0] for x in (at, names, keys, often))
        if not len(at):
            break
        touching = np.diff(at) == 1
        first_wins = (often[:-1] > often[1:]) | ((often[:-1] == often[1:]) & (keys[:-1] >= keys[1:]))
        same = keys[:-1] == keys[1:]
        kept = np.ones(len(at), bool)
        kept[1:] &= ~touching | same | ~first_wins
        kept[:-1] &= ~touching | same | first_wins
        places = at[kept]
        # of equal pairs that overlap each other, as in a a a, every other one is replaced
        heads = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        offset = np.arange(len(places)) - np.repeat(heads, np.diff(np.append(heads, len(places))))
        chosen = offset % 2 == 0
        places, names = places[chosen], names[kept][chosen]
        ends = np.append(starts, n)
        found.append((names, starts[places], starts[places + 1], ends[places + 2]))

        symbols = symbols.copy()
        symbols[places] = names
        live = np.zeros(len(starts), bool)
        live[at] = True
        live[places] = True
        live[np.maximum(places - 1, 0)] = True
        stays = np.ones(len(starts), bool)
        stays[places + 1] = False
        symbols, starts, live = symbols[stays], starts[stays], live[stays][:-1]
    return starts, found


def _halves(starts: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``start, middle, end`` of the nodes that join each text's last symbols by halves."""
    first = np.searchsorted(starts, cuts)
    index = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    inner = np.flatnonzero(index)
    size = index[inner] & -index[inner]
    bounds = np.append(starts, cuts[-1])
    last = np.repeat(first[1:], np.diff(first))[inner]
    return bounds[inner - size], starts[inner], bounds[np.minimum(inner + size, last)]


class _Stretches:
    """Compares stretches of words through sums of their hashes, once modulo 2^64 and once modulo a
    prime: regular texts of two words (Thue-Morse) can deceive the first, chance the second."""

    PRIME = np.uint64((1 << 31) - 1)

    def __init__(self, words: np.ndarray):
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * self.power[:-1])])
        power = np.array([1, 48271], np.uint64)
        while len(power) <= len(words):
            power = np.concatenate([power, power * (power[-1] * power[1] % self.PRIME) % self.PRIME])
        self.small_power = power
        self.small_sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words ^ _OTHER) % self.PRIME * power[: len(words)] % self.PRIME)])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those from ``b``, where ``a <= b``."""
        same = (self.sums[a + length] - self.sums[a]) * self.power[b - a] == self.sums[b + length] - self.sums[b]
        one = (self.small_sums[a + length] - self.small_sums[a]) % self.PRIME * self.small_power[b - a] % self.PRIME
        return same & (one == (self.small_sums[b + length] - self.small_sums[b]) % self.PRIME)

    def reach(self, a: np.ndarray, shift: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on (``step`` 1) or before it (-1) equal those ``shift`` further
        on, up to ``room``."""
        out = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            more = np.full(len(a), 1 << bit)
            can = np.flatnonzero(out + more <= room)
            start = a[can] + out[can] if step > 0 else a[can] - out[can] - more[can]
            good = can[self.equal(start, start + shift[can], more[can])]
            out[good] += 1 << bit
        return out


def _least_periods(start, end, period, *more):
    """One row for each stretch: that with its smallest period."""
    order = np.lexsort((period, end, start))
    start, end, period, *more = (x[order] for x in (start, end, period, *more))
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return tuple(x[new] for x in (start, end, period, *more))


def _crossing(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """``start, end, period, node`` of the runs around the middle of each node, within the node.

    With four periods or more, a run has two whole ones on one side of the middle at least.
    """
    stretches = _Stretches(words)
    found = []
    for right in (True, False):
        room = ((end - middle) if right else (middle - start)) // 2
        room[end - start < MIN_WORDS] = 0
        before = np.concatenate([[0], np.cumsum(room)])
        for low in range(0, int(before[-1]), CHUNK):
            high = min(low + CHUNK, int(before[-1]))
            a, z = np.searchsorted(before, low, "right") - 1, np.searchsorted(before, high, "left")
            taken = np.minimum(before[a + 1 : z + 1], high) - np.maximum(before[a:z], low)
            node = np.repeat(np.arange(a, z), taken)
            period = np.arange(low, high) - before[node] + 1
            anchor = middle[node] if right else middle[node] - period
            near = words[anchor] == words[anchor + period] if right else words[anchor - 1 + period] == words[anchor - 1]
            node, period, anchor = node[near], period[near], anchor[near]
            square = stretches.equal(anchor if right else anchor - period, anchor + period if right else anchor, period)
            node, period, anchor = node[square], period[square], anchor[square]
            last = anchor + period + stretches.reach(anchor, period, end[node] - anchor - period, 1)
            first = anchor - stretches.reach(anchor, period, anchor - start[node], -1)
            long = last - first >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(_least_periods(first[long], last[long], period[long], node[long]))
    return _least_periods(*(np.concatenate(x) for x in zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _whole(start, end, period) -> tuple[np.ndarray, ...]:
    """Drops stretches that lie in another one with the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    if len(start):
        reach = np.maximum.accumulate(end + period * (int(end.max()) + 1))
        inside = np.zeros(len(start), bool)
        inside[1:] = (period[1:] == period[:-1]) & (end[1:] + period[1:] * (int(end.max()) + 1) <= reach[:-1])
        start, end, period = start[~inside], end[~inside], period[~inside]
    return _least_periods(start, end, period)


def find_runs(words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``start, end, period`` of all runs, by start. Text ``i`` has the words ``cuts[i]`` to
    ``cuts[i + 1] - 1``, given as 64-bit hashes."""
    text_of = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    starts, found = pair_up(words, text_of)
    nodes = _halves(starts, cuts)
    names, *places = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    order = np.argsort(names, kind="stable")
    names, places = names[order], [p[order] for p in places]
    heads = np.flatnonzero(np.diff(names, prepend=~names[:1]))  # each symbol's first place
    counts = np.diff(np.append(heads, len(names)))
    start, end, period, node = _crossing(words, *(np.concatenate([p[heads], q]) for p, q in zip(places, nodes)))
    copied = node < len(heads)
    of = node[copied]
    # the same run at every place of its symbol
    copies = counts[of]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = places[0][np.repeat(heads[of], copies) + nth] - np.repeat(places[0][heads[of]], copies)
    spread = [np.repeat(x[copied], copies) for x in (start, end, period)]
    return _whole(
        np.concatenate([start[~copied], spread[0] + shift]), np.concatenate([end[~copied], spread[1] + shift]),
        np.concatenate([period[~copied], spread[2]]),
    )


def _collapse(block: Block, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words, joined by one space, without those after a run's first period."""
    depth = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    edges = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(edges, block.starts[kept], 1)
    np.add.at(edges, block.ends[kept], -1)
    taken, data = np.cumsum(edges)[:-1] > 0, block.data.copy()
    text_of = np.searchsorted(block.cuts, kept, "right")
    spaces = block.ends[kept[:-1][text_of[:-1] == text_of[1:]]]
    data[spaces], taken[spaces] = 32, True
    bounds = np.concatenate([[0], np.cumsum(taken)])[block.offsets]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())


def _search(batches):
    for batch in batches:
        sizes, runs, texts = [], [], []
        for block in blocks(batch.column(1)):
            start, end, period = find_runs(word_hashes(block), block.cuts)
            row = np.searchsorted(block.cuts, start, "right") - 1
            values = pa.StructArray.from_arrays([pa.array(start - block.cuts[row]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"])
            sizes.append(np.diff(block.cuts))
            runs.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32)), values))
            texts.append(_collapse(block, start, end, period))
        if sizes:
            columns = [batch.column(0), pa.array(np.concatenate(sizes)), pa.concat_arrays(runs), pa.concat_arrays(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    A run is a longest stretch of words in which words one period apart are equal; it has the
    smallest such period, six words and four periods at least. ``runs`` lists ``start`` (a word
    number from 0), ``length`` and ``period`` by start, then length. ``collapsed`` has the words
    joined by one space, less those after the first period of a run. A null or blank text has no
    words and no runs. Repeated rows give equal results; other columns are ignored.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_search, RUNS)
