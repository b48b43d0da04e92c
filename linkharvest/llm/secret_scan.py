"""Finds secrets in texts: by fixed patterns, and by a linear-chain conditional random field (CRF).

The field tags words as the beginning of a secret, its inside, or outside of one. It looks at a
word's shape, at what stands before and after it, and at how many such words the document has. Words
end at white space, quotes, brackets and the marks that join a key to its value, as in JSON, settings
files and URLs. Only words that could be a secret at all (six or more characters of keys and hashes,
as in the patterns, a digit among them) are in question; any other word is outside, and the runs between are decoded by Viterbi.

It is trained at the start of a scan on what the patterns find in a bounded sample, with the words
that they leave as counterexamples, and then finds secrets of that kind that no pattern covers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.llm.words import SPACE, Block, blocks

#: kinds in the order in which spans with one start are listed
KINDS = ("assign", "access", "hex", "crf")
SAMPLE_DOCS, SAMPLE_CHARS = 600, 20_000
MIN_LENGTH = 6

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential", re.I)
_OUT, _BEGIN, _IN = range(3)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the patterns match, in order; ``kind`` indexes KINDS."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    low = text.lower()
    if "passw" in low or "secret" in low or "token" in low or "api" in low:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_DIGIT, _UPPER = _table("0123456789"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER, _HEXES = _table("abcdefghijklmnopqrstuvwxyz"), _table("0123456789abcdefABCDEF")
_SECRET = _DIGIT | _UPPER | _LOWER | _table("+/_=-.")
_EDGE = ~(_DIGIT | _UPPER | _LOWER)
_EDGE[128:] = False
_BETWEEN = SPACE | _table("\"'`:=@,;&?()[]{}<>")

SIZES = {"shape": 72, "before": 4, "after": 2, "document": 3}


@dataclass
class Runs:
    """Words in question of one block: text, first and last character, features, and where runs of
    neighbouring ones begin."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def _runs(block: Block, texts: list[str | None]) -> Runs:
    sums = lambda table: np.concatenate([[0], np.cumsum(table[block.data], dtype=np.int64)])
    digits = sums(_DIGIT)
    at = np.flatnonzero((block.ends - block.starts >= MIN_LENGTH) & (digits[block.ends] > digits[block.starts]))
    start, end = block.starts[at].copy(), block.ends[at].copy()
    while len(at):  # marks around a word are not part of it
        head, tail = _EDGE[block.data[start]] & (start < end - 1), _EDGE[block.data[end - 1]] & (start < end - 1)
        if not (head.any() or tail.any()):
            break
        start, end = start + head, end - (tail & (start + head < end - 1))
    secret, upper, lower, hexes = (sums(t) for t in (_SECRET, _UPPER, _LOWER, _HEXES))
    count = lambda c: c[end] - c[start]
    own = (end - start >= MIN_LENGTH) & (count(secret) == end - start) & (count(digits) > 0)
    at, start, end = at[own], start[own], end[own]
    size = end - start
    cases = np.where(count(upper) == 0, np.where(count(lower) == 0, 0, 1), np.where(count(lower) == 0, 2, 3))
    lengths = np.searchsorted([16, 20, 24, 32, 48], size, "right") // 2
    shape = ((cases * 3 + lengths) * 3 + np.minimum(2, 4 * count(digits) // size)) * 2 + (count(hexes) == size)
    text = np.searchsorted(block.offsets, start, "right") - 1
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    first = letters[start] - letters[block.offsets[text]]
    last = letters[end] - letters[block.offsets[text]]
    before = np.zeros(len(at), np.int64)
    for k, (row, a, z) in enumerate(zip(text.tolist(), first.tolist(), last.tolist())):
        whole = texts[block.first + row]
        context = whole[max(0, a - 24) : a]
        joined = context.rstrip(" \"'").endswith((":", "="))
        login = joined and whole[z : z + 1] == "@"  # user:password@host
        before[k] = 2 * (login or bool(_KEY.search(context))) + joined
    follows = np.zeros(len(at), bool)
    follows[1:] = (np.diff(at) == 1) & (text[1:] == text[:-1])
    after = np.concatenate([follows[1:], [False]]).astype(np.int64) if len(at) else before
    share = 100 * np.bincount(text, minlength=block.rows) // np.maximum(1, np.diff(block.cuts))
    features = np.stack([shape, before, after, np.searchsorted([1, 5], share, "right")[text]], axis=1) if len(at) else np.zeros((0, 4), np.int64)
    return Runs(text + block.first, first, last, features, np.append(np.flatnonzero(~follows), len(at)))


class SecretTagger:
    """The field's weights: one table for each feature, and one for neighbouring tags."""

    def __init__(self):
        self.tables = [np.zeros((n, 3)) for n in SIZES.values()]
        self.moves = np.zeros((3, 3))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(t[features[:, k]] for k, t in enumerate(self.tables))

    def _steps(self) -> np.ndarray:
        steps = self.moves.copy()
        steps[_OUT, _IN] = -1e9  # the inside follows a beginning or an inside
        return steps

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> None:
        """Maximise the likelihood of tagged runs (features, tags) by gradient steps. Runs of one
        length are taken together through the forward and backward pass."""
        by_size: dict[int, list] = {}
        for features, tags in runs:
            by_size.setdefault(len(tags), []).append((features, tags))
        groups = [(np.stack([f for f, _ in g]), np.stack([t for _, t in g])) for g in by_size.values()]
        params, total = [*self.tables, self.moves], max(1, sum(len(t) for _, t in runs))
        speed = [np.zeros_like(p) for p in params]
        for _ in range(rounds):
            grads, steps = [-decay * total * p for p in params], self._steps()
            for features, tags in groups:
                n, size = tags.shape
                unary = self.scores(features.reshape(-1, 4)).reshape(n, size, 3)
                ahead, behind = np.empty_like(unary), np.empty_like(unary)
                ahead[:, 0], behind[:, -1] = unary[:, 0] + steps[_OUT], steps[:, _OUT]
                for t in range(1, size):
                    ahead[:, t] = unary[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
                for t in range(size - 2, -1, -1):
                    behind[:, t] = np.logaddexp.reduce(steps + (unary[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
                whole = np.logaddexp.reduce(ahead[:, -1] + behind[:, -1], axis=1)
                wrong = np.eye(3)[tags] - np.exp(ahead + behind - whole[:, None, None])
                for k in range(4):
                    np.add.at(grads[k], features[:, :, k].ravel(), wrong.reshape(-1, 3))
                grads[4][_OUT] += wrong[:, 0].sum(0)
                grads[4][:, _OUT] += wrong[:, -1].sum(0)
                for t in range(1, size):
                    pair = np.exp(ahead[:, t - 1, :, None] + steps + (unary[:, t] + behind[:, t])[:, None] - whole[:, None, None])
                    np.add.at(grads[4], (tags[:, t - 1], tags[:, t]), 1)
                    grads[4] -= pair.sum(0)
            for p, g, v in zip(params, grads, speed):
                v += (g / total) ** 2
                p += rate * g / total / (np.sqrt(v) + 1e-8)

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best tags of one run, which has words outside of secrets on both sides."""
        steps = self._steps()
        best, back = scores[0] + steps[_OUT], []
        for own in scores[1:]:
            ways = best[:, None] + steps
            back.append(ways.argmax(0))
            best = ways.max(0) + own
        tags = [int((best + steps[:, _OUT]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def train_tagger(texts: list[str]) -> SecretTagger:
    """A tagger that has learnt from what the patterns find in ``texts``."""
    examples = []
    for block in blocks(pa.array(texts, pa.string()), between=_BETWEEN):
        runs = _runs(block, texts)
        spans = {row: base_spans(texts[row]) for row in set(runs.text.tolist())}
        tags = np.zeros(len(runs.text), np.int64)
        for k, (row, a, z) in enumerate(zip(runs.text.tolist(), runs.start.tolist(), runs.end.tolist())):
            hit = next((s for s in spans[row] if s[0] < z and a < s[2]), None)
            tags[k] = _OUT if hit is None else _BEGIN if k == 0 or runs.text[k - 1] != row or runs.end[k - 1] <= hit[0] else _IN
        examples += [(runs.features[a:z], tags[a:z]) for a, z in zip(runs.bounds, runs.bounds[1:]) if z > a]
    tagger = SecretTagger()
    tagger.moves[_OUT, _OUT] = 1.0  # without examples, nothing is a secret
    if examples:
        tagger.fit(examples)
        # what stands before a word speaks for a secret only if the examples have shown it
        before = tagger.tables[1]
        seen = np.bincount(np.concatenate([f[:, 1] for f, _ in examples]), minlength=len(before)) > 0
        before[~seen, _OUT] += np.ptp(before[seen], axis=1).max()
    return tagger


def find_secrets(texts: pa.Array, tagger: SecretTagger):
    """For each text the spans of the patterns, and those that only the tagger finds."""
    strings = texts.to_pylist()
    base = [base_spans(t) if t else [] for t in strings]
    more: list[list] = [[] for _ in strings]
    for block in blocks(texts, between=_BETWEEN):
        runs = _runs(block, strings)
        scores = tagger.scores(runs.features)
        for a, z in zip(runs.bounds.tolist(), runs.bounds[1:].tolist()):
            if a == z:
                continue
            row, spans = int(runs.text[a]), []
            for k, tag in enumerate(tagger.decode(scores[a:z]), a):
                if tag == _BEGIN:
                    spans.append([int(runs.start[k]), 3, int(runs.end[k])])
                elif tag == _IN:
                    spans[-1][2] = int(runs.end[k])
            more[row] += [tuple(s) for s in spans if not any(b[0] < s[2] and s[0] < b[2] for b in base[row])]
    return base, more


def _scan(tagger: SecretTagger):
    def run(batches):
        for batch in batches:
            base, more = find_secrets(batch.column(1), tagger)
            listed = lambda spans: ",".join(f"{KINDS[k]}:{a}:{z}" for a, k, z in sorted(spans))
            columns = [pa.array([sum(k == kind for _, k, _ in b) for b in base], pa.int64()) for kind in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array([listed(b) for b in base], pa.string()), pa.array([listed(b + m) for b, m in zip(base, more)], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"],
            )

    return run


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts of each pattern's matches, and ``base`` and ``spans``: the patterns' matches and
    all finds as ``kind:start:end``, in characters, end exclusive, joined by commas.

    The tagger learns from at most 600 documents of up to 20,000 characters that have a long key or
    hash, and as many of any kind, chosen by a hash of their ids; every text is scanned whole. A null
    text counts as empty; repeated rows are scanned alike.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    short = docs.where(F.length("text") <= SAMPLE_CHARS)
    order = [F.xxhash64("doc_id"), F.xxhash64("text")]
    keyed = short.where(F.col("text").rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}")).orderBy(*order).limit(SAMPLE_DOCS)
    sample = keyed.unionAll(short.orderBy(*order).limit(SAMPLE_DOCS)).select("text").collect()
    tagger = train_tagger([r["text"] for r in sample])
    found = docs.mapInArrow(_scan(tagger), "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base", "spans")
