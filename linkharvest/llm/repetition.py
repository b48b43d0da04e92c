"""Repetition rules: how much of a text lies inside repeated n-grams and lines.

Rolling hashes of several n-gram lengths are compared within each text; every character of a word
that lies in a repeated n-gram counts, the first occurrence included. All counts are made with
numpy over blocks of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkharvest.llm.session import prepare
from linkharvest.llm.words import Block, blocks, mix, span_hashes, window_hashes, word_hashes

#: most of a text's word characters, in percent, that may lie in repeated n-grams of each length
NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: most of a text's characters, in percent, that may lie in lines equal to an earlier one
LINE_LIMIT = 20
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts and verdicts of :func:`repetition_report` for each text of a block."""
    letters = (block.data & 0xC0) != 0x80  # a character's first byte
    chars = _sums(letters)
    text_of = np.repeat(np.arange(block.rows), np.diff(block.cuts))
    width = chars[block.ends] - chars[block.starts]
    hashes = word_hashes(block)
    of_text = lambda sums: sums[block.cuts[1:]] - sums[block.cuts[:-1]]
    n_words, word_chars = np.diff(block.cuts), of_text(np.concatenate([[0], np.cumsum(width)]))
    symbols = _sums(_SYMBOL[block.data])

    covered, live = {}, None
    for n in (3, *NGRAM_LIMITS):
        inside = np.zeros(len(hashes) + 1, np.int64)
        if len(hashes) >= n:
            keys = window_hashes(hashes, n)
            at = np.flatnonzero(text_of[: len(keys)] == text_of[n - 1 :])
            if live is not None:  # both shorter n-grams of a repeated one are repeated too
                at = at[live[at] & live[at + n - last]]
            at = at[_twice(mix(keys[at] + text_of[at].astype(np.uint64) * _STEP))]
            np.add.at(inside, at, 1)
            np.add.at(inside, at + n, -1)
            live, last = np.zeros(len(hashes) + 1, bool), n
            live[at] = True
        covered[n] = np.cumsum(inside)[:-1] > 0

    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([block.offsets[1:], breaks]))
    words_before = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
    filled = words_before[1] > words_before[0]
    starts, ends = starts[filled], ends[filled]
    line_of = np.searchsorted(block.offsets, starts, "right") - 1
    keys = mix(span_hashes(block.data, starts, ends) + line_of.astype(np.uint64) * _STEP)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_chars = np.bincount(line_of[again], (chars[ends] - chars[starts])[again], block.rows)

    kept = line_chars * 100 <= LINE_LIMIT * (chars[block.offsets[1:]] - chars[block.offsets[:-1]])
    for n, limit in NGRAM_LIMITS.items():
        kept &= 100 * of_text(np.concatenate([[0], np.cumsum(width * covered[n])])) <= limit * word_chars
    repeats = of_text(_sums(covered[3]))
    failed = (n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": symbols[block.offsets[1:]] - symbols[block.offsets[:-1]],
        "n_dup_lines": np.bincount(line_of[again], minlength=block.rows), "n_repeat_words": repeats,
        "base_failed": failed, "kept": kept & ~failed,
    }


def _reports(batches):
    for batch in batches:
        parts = [measure(b) for b in blocks(batch.column(1))]
        if parts:
            columns = {k: pa.array(np.concatenate([p[k] for p in parts])) for k in parts[0]}
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], names=["doc_id", *columns])


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row of counts and a verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts with fewer than 50 words, or with more than half of them in
    repeated three-word runs; others are ``kept`` if their repetition is within ``NGRAM_LIMITS``
    and ``LINE_LIMIT``. A null text counts as empty and fails. Repeated rows are judged alike.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_reports, COUNTS)


def _keep(column: int):
    def run(batches):
        for batch in batches:
            parts = [measure(b)["kept"] for b in blocks(batch.column(column))]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts)))

    return run


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`repetition_report` keeps, with all their columns."""
    prepare(docs.sparkSession)
    return docs.mapInArrow(_keep(docs.columns.index("text")), docs.schema)
