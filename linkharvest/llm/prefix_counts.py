"""Exact token counts of every prefix of a text, so that texts can be cut to a budget without
encoding them again.

The tokens of a word are found from the left: the last token of a prefix is the only one that fits
the last token of what stands before it, where two tokens fit if encoding their joined characters
gives the same two. So each prefix costs a few look-ups, however long the word is. A prefix that
ends inside a word is counted as the tokenizer would count the cut text, with its end-of-word mark.

Works for ``tokenizers`` files of byte-pair models that drop white space, such as
``word_bpe_49k.json``: there words share no tokens. Counts of words seen before are remembered.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from linkharvest.llm.encoder import _BYTES, _PLAIN, MAX_PARTS, _Known
from linkharvest.llm.session import prepare

_WORD = re.compile(r"[^ \n\r\t]+[ \n\r\t]*|[ \n\r\t]+")
LONG_WORD = 40
COUNTS = "doc_id long, n_bytes long, counts array<int>"


@lru_cache(maxsize=1)
def _joining() -> frozenset[str]:
    """Characters that can merge with the one before them when a text is composed (NFC)."""
    seconds = {chr(c) for c in (*range(0x1161, 0x1176), *range(0x11A8, 0x11C3))}  # Hangul vowels and finals
    for code in range(sys.maxunicode + 1):
        parts = unicodedata.decomposition(chr(code)).split()
        if len(parts) == 2 and parts[0][0] != "<":
            seconds.add(chr(int(parts[1], 16)))
    return frozenset(seconds)


class PrefixCounter:
    """Counts the tokens of all prefixes, special tokens' strings included as the library has them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model, steps = rules["model"], (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or not model["end_of_word_suffix"]:
            raise ValueError(f"{path}: only models that end words and drop white space are supported")
        self.end = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        self.longest = max(map(len, self.vocab))
        inner = models.BPE(vocab=self.vocab, merges=[tuple(m) for m in model["merges"]])
        tokens = lambda bpe, text: [t.value for t in bpe.tokenize(text)]
        pair = lambda a, b: [a, b] if a else [b]
        self.fits = _Known(lambda ab: tokens(inner, ab[0] + ab[1]) == pair(*ab))
        self.fits_at_end = _Known(lambda ab: tokens(self.tokenizer.model, ab[0] + ab[1]) == pair(ab[0], ab[1] + self.end))
        self.words = _Known(self._word)
        self.beginnings = {"": ("", 0, b"")}
        self.split = regex.compile(steps[0]["pattern"]["Regex"])
        markers = [t["content"] for t in rules["added_tokens"]]
        self.markers = re.compile("|".join(map(re.escape, markers))) if markers else None

    def _state(self, shown: str, at: int, before) -> tuple[str, int, int]:
        """The last token and the number of tokens of ``shown[:at]`` inside a word, and the number if
        the word ends there; ``before`` gives the same for a shorter prefix."""
        last, inside, ended = "", 0, 0
        for start in range(at - 1, max(at - self.longest, 0) - 1, -1):
            token = shown[start:at]
            ahead, count, _ = before(start)
            if not inside and token in self.vocab and self.fits[ahead, token]:
                last, inside = token, count + 1
            if not ended and token + self.end in self.vocab and self.fits_at_end[ahead, token]:
                ended = count + 1
            if inside and ended:
                break
        return last, inside, ended

    def _symbols(self, shown: str) -> bytes:
        """Tokens of each prefix of a piece, by its bytes, as 32-bit integers. Words share their
        beginnings, so those are remembered with their counts; all shorter ones are known then."""
        known, begun = min(len(shown), LONG_WORD), self.beginnings
        if len(begun) >= 2 * MAX_PARTS:
            begun.clear()
            begun[""] = ("", 0, b"")
        while (state := begun.get(shown[:known])) is None:
            known -= 1
        counts = state[2]
        for at in range(known + 1, min(len(shown), LONG_WORD) + 1):
            last, inside, ended = self._state(shown, at, lambda start: begun[shown[:start]])
            counts += ended.to_bytes(4, "little")
            begun[shown[:at]] = (last, inside, counts)
        if len(shown) <= LONG_WORD:
            return counts
        states = [begun[shown[:at]] for at in range(LONG_WORD + 1)]
        for at in range(LONG_WORD + 1, len(shown) + 1):
            states.append(self._state(shown, at, states.__getitem__))
        return counts + array("i", [s[2] for s in states[LONG_WORD + 1 :]]).tobytes()

    def _piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece, by its characters."""
        if piece.isascii() and piece.isalnum():
            return memoryview(self._symbols(piece)).cast("i").tolist()
        counts = memoryview(self._symbols(piece.encode().decode("latin-1").translate(_BYTES))).cast("i")
        return [counts[at - 1] for at in accumulate(len(c.encode()) for c in piece)]

    def _size(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _normal(self, text: str, pieces: list[tuple[int, int]]) -> list[int]:
        """Tokens of each prefix of a text in normal form, which is cut at ``pieces``."""
        out, before = [0] * len(text), 0
        for k, (start, end) in enumerate(pieces):
            piece = text[start:end]
            # a cut contraction such as 'r of 're falls into two pieces
            own = [self._size(piece[: n + 1]) for n in range(len(piece))] if piece[0] == "'" and len(piece) < 4 else self._piece(piece)
            out[start:end] = [before + n for n in own]
            before += own[-1]
            following = pieces[k + 1][0] if k + 1 < len(pieces) else len(text)
            out[end:following] = [before] * (following - end)
        return out

    def _word(self, word: str) -> bytes:
        bare = word.rstrip(" \n\r\t")
        if bare.isascii() and bare.isalpha():
            counts = self._symbols(bare.lower())
            return counts + counts[-4:] * (len(word) - len(bare))
        if max(word) < "\u0100" and not word.encode("latin-1").translate(None, _PLAIN):
            return array("i", self._normal(word.lower(), [m.span() for m in self.split.finditer(word.lower())])).tobytes()
        # characters that compose with what follows are taken together; a cut between them is rare
        # and goes through the library from the start of its piece
        heads = [k for k, c in enumerate(word) if not k or (not unicodedata.combining(c) and c not in _joining())] + [len(word)]
        parts = [self.tokenizer.normalizer.normalize_str(word[a:b]) for a, b in zip(heads, heads[1:])]
        text = "".join(parts)
        pieces = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        counts, starts = self._normal(text, pieces), [0] * (len(text) + 1)
        for a, b in pieces:
            starts[a + 1 : b + 1] = [a] * (b - a)
        out, done = [], 0
        for a, b, part in zip(heads, heads[1:], parts):
            first = starts[done]
            before = counts[first - 1] if first else 0
            out += [before + self._size(text[first:done] + word[a:k]) for k in range(a + 1, b)]
            done += len(part)
            out.append(counts[done - 1] if done else 0)
        return array("i", out).tobytes()

    def _plain_text(self, text: str) -> np.ndarray:
        own = [self.words[w] for w in _WORD.findall(text)]
        if not own:
            return np.zeros(0, np.int32)
        flat = np.frombuffer(b"".join(own), "<i4")
        lengths = np.fromiter(map(len, own), np.int64, len(own)) // 4
        ends = np.cumsum(lengths)
        totals = np.cumsum(flat[ends - 1])
        return flat + np.repeat(np.concatenate([[0], totals[:-1]]), lengths).astype(np.int32)

    def count(self, text: str | None) -> np.ndarray:
        """The number of tokens of each prefix: value ``k`` is for the first ``k + 1`` characters."""
        text = text or ""
        if self.markers is None or not self.markers.search(text):
            return self._plain_text(text)
        parts, at, before = [], 0, 0
        for marker in self.markers.finditer(text):
            part = self._plain_text(text[at : marker.end()]) + before
            whole = marker.start() - at
            before = part[-1] = (part[whole - 1] if whole else before) + 1
            parts.append(part)
            at = marker.end()
        return np.concatenate([*parts, self._plain_text(text[at:]) + before]).astype(np.int32)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each file and worker process, which keeps what it has seen between tasks."""
    return PrefixCounter(path)


def _count(tokenizer: str):
    def run(batches):
        counts = counter(tokenizer)
        for batch in batches:
            rows = [counts.count(text.as_py()) for text in batch.column(1)]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *rows]))
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.ListArray.from_arrays(pa.array(bounds), values)], names=["doc_id", "n_bytes", "counts"])

    return run


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, counts`` for each row of ``docs`` (``doc_id``, ``text``); element ``k`` of
    ``counts`` is the exact number of tokens of the text's first ``k`` characters.

    The numbers are those of the ``tokenizers`` file without begin and end tokens. A null or empty
    text has no bytes and no counts. Repeated rows are counted alike; other columns are ignored.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_count(tokenizer), COUNTS)


def tokens_in(counts: Column, chars: Column | None = None) -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text."""
    size = F.size(counts)
    at = size if chars is None else F.least(chars, size)
    return F.coalesce(F.get(counts, at - 1), F.lit(0)).cast("long")


def chars_within(counts: Column, tokens: int) -> Column:
    """The longest prefix, in characters, that has at most ``tokens`` tokens.

    One more character can lower the count, as it may complete a word that is a single token, so
    this isn't always the place where the count first exceeds the budget."""
    from_end = F.array_position(F.transform(F.reverse(counts), lambda n: n <= tokens), True)
    cut = F.when(from_end == 0, 0).otherwise(F.size(counts) - from_end + 1)
    return F.when(tokens_in(counts) <= tokens, F.size(counts)).otherwise(cut).cast("long")
