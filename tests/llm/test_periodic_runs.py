"""Periodic runs against a search of every period; the texts are made up."""

import random

import numpy as np
import pytest

from linkharvest.llm import periodic_runs, queries
from linkharvest.llm.words import mix


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end, period) for (start, end), period in found.items())


def words_with_runs(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(4) if words else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 8)
        for k in range(start, min(len(words), start + rng.randrange(50))):
            words[k] = words[start + (k - start) % period]
    return words


@pytest.mark.parametrize("chunk", [7, 1 << 19])
def test_all_runs_are_found(monkeypatch, chunk):
    monkeypatch.setattr(periodic_runs, "CHUNK", chunk)
    rng = random.Random(chunk)
    for _ in range(150):
        texts = [words_with_runs(rng) for _ in range(rng.randrange(1, 8))]
        cuts = np.cumsum([0, *map(len, texts)])
        got = periodic_runs.find_runs(mix(np.array([w + 1 for t in texts for w in t], np.uint64)), cuts)
        assert list(zip(*(x.tolist() for x in got))) == [(a + c, b + c, p) for t, c in zip(texts, cuts.tolist()) for a, b, p in plain_runs(t)]


def test_a_regular_text_without_runs():
    """The Thue-Morse word has no run, but sums of hashes modulo a power of two see some in it."""
    words = mix(np.array([k.bit_count() % 2 + 1 for k in range(8192)], np.uint64))
    assert not len(periodic_runs.find_runs(words, np.array([0, len(words)]))[0])


def test_documents(spark):
    once = "so it goes on "
    texts = {
        1: "well " + once * 5 + "so it\nthen stops", 2: "a a\ta  a a\n a", 3: "a a a a a", 4: None, 5: "", 6: " \n", 7: "word " * 300_000,
        8: "x y z " * 4 + "é é é é é é é", 9: "no runs at all here",
    }
    rows = [(k, t, "clash", 1) for k, t in texts.items()] + [(1, texts[1], "repeated", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start long")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in got}
    assert found == {
        1: ([(1, 22, 4)], "well so it goes on then stops"), 2: ([(0, 6, 1)], "a"), 3: ([], "a a a a a"), 4: ([], ""), 5: ([], ""), 6: ([], ""),
        7: ([(0, 300_000, 1)], "word"), 8: ([(0, 12, 3), (12, 7, 1)], "x y z é"), 9: ([], "no runs at all here"),
    }
    longest = {r["doc_id"]: tuple(r)[1:6] for r in queries.run_digests(docs).collect()}
    assert longest[8] == (2, 0, 12, 3, 4000) and longest[9] == (0, None, None, None, None)
    assert queries.run_digests(docs.limit(0)).isEmpty()
