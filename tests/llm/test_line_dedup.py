"""Line dedup against the edit distance of every two lines; the lines are made up."""

import random

import pytest

from linkharvest.llm import line_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    head = next((k for k in range(short) if a[k] != b[k]), short)
    tail = next((k for k in range(short) if a[-1 - k] != b[-1 - k]), short)
    return max(len(a), len(b)) - head - tail <= 1


def test_same_pairs_in_another_order(spark):
    lines = ["ship of oak of elm of ash sails north past grey cliffs today", "ship of elm of oak of ash sails north past grey cliffs today"]
    texts = [lines[0], lines[0].replace("today", "soon"), lines[1], lines[1].replace("today", "tonight")]
    docs = spark.createDataFrame([(k + 1, t, "en", "s", 0) for k, t in enumerate(texts)], DOCS)
    assert {(r["doc_id"], r["first_doc_id"]) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 1), (4, 3)}


@pytest.mark.parametrize("min_words", [1, 3, 8])
def test_every_near_line_is_found(spark, min_words):
    rng, lines = random.Random(min_words), []
    for _ in range(260):
        line = list(rng.choice(lines)) if lines and rng.random() < 0.7 else [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 13, 20, 70, 150]))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line) + 1)
            line[at : at + rng.randrange(2)] = [rng.choice("abcde")] * rng.randrange(2)
        lines.append(line or ["a"])
    docs = spark.createDataFrame([(k, " ".join(x), "en", "s", 0) for k, x in enumerate(lines)], DOCS)
    got = {r["doc_id"]: r["first_doc_id"] for r in line_dedup.repeated_lines(docs, min_words).collect()}
    expected = {}
    for k, line in enumerate(lines):
        first = lines.index(line)
        # a copy names its earliest form or, if that is earlier, the first line near to it
        found = [first] if first < k else []
        if len(line) >= min_words and first == k:
            found += [j for j in range(k) if len(lines[j]) >= min_words and near(lines[j], line)]
        if found:
            expected[k] = min(found)
    assert got == expected


def test_columns_may_have_any_names(spark):
    rows = [(1, "one line here", 5, 6, 7), (2, "one line here\nmore", 8, 9, 0), (3, None, 1, 1, 1), (4, "one line here", 1, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines long, left long, doc long")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [rows[0], (2, "more", 8, 9, 0), rows[2]]
