"""Token ids of many texts through a ``tokenizers`` file, remembering the ids of pieces seen.

Byte-pair models work on the pieces that their split pattern cuts; most pieces of a corpus recur,
while encoding one is slow. A text whose characters are all ASCII or Latin-1 is cut by that pattern,
and each piece's ids are looked up, which equals encoding the whole text. Any other text, and one
with a special token's marker, goes whole through the tokenizer.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_PARTS = 400_000
MAX_PIECES = 600_000

_PLAIN = bytes([9, 10, 13, *range(32, 127), *range(161, 173), *range(174, 256)])
#: byte-level models write each byte as one printable character; the others follow from 256 on
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: chr(b) for b in _SHOWN} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}
#: the letters and numbers among plain characters
_LETTERS = "".join(c for c in map(chr, _PLAIN) if c.isalpha())
_NUMBERS = "".join(c for c in map(chr, _PLAIN) if c.isnumeric())
#: how byte-level models cut a text if they bring no pattern of their own
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Known(dict):
    """Values that are made when they are first asked for. When ``most`` are known, those not
    asked for again until the next time are forgotten."""

    def __init__(self, make, most: int = MAX_PARTS):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        value = self[key] = self.make(key) if value is None else value
        return value


class Encoder:
    """Encodes texts as ``Tokenizer.encode`` does with ``add_special_tokens=False``.

    A special token's marker inside a text becomes that token, unless ``literal``: then it is encoded
    like any other characters.
    """

    def __init__(self, path: str, literal: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.markers = [t["content"] for t in rules["added_tokens"]]
        steps = rules["pre_tokenizer"].get("pretokenizers") or [rules["pre_tokenizer"]]
        kinds = [s["type"] for s in steps]
        spaces = kinds == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not rules["normalizer"]
        #: lower case, and white space only parts pieces
        self.folded = kinds == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and [
            s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])
        ] == ["NFC", "Replace", "Lowercase"]
        self.cut = None
        if spaces or self.folded:
            pattern = _SPLIT if spaces else steps[0]["pattern"]["Regex"]
            self.cut = re.compile(pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS)).findall
        self.pieces = _Known(self._piece, MAX_PIECES)

    def _piece(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        if word.isascii() and word.isalnum():
            shown = word if len(word) == len(piece) else _BYTES[32] + word
        else:
            shown = piece.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def _plain(self, text: str) -> bool:
        try:
            odd = text.encode("latin-1").translate(None, _PLAIN)
        except UnicodeEncodeError:
            return False
        return not odd and not any(marker in text for marker in self.markers)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.cut is None or not self._plain(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, self.cut(text.lower() if self.folded else text)))


@lru_cache(maxsize=2)
def encoder(path: str, literal: bool = False) -> Encoder:
    """One encoder for each file and worker process, which keeps what it has seen between tasks."""
    return Encoder(path, literal)
