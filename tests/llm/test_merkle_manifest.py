"""The hash tree against one built in memory, level by level; the texts are made up."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from linkharvest.llm import merkle_manifest as manifest
from linkharvest.session import work_dir

SCHEMA = "doc_id long, text string, lang string, _tree string, place long"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def siblings_of(levels, at):
    found = []
    for level in levels[:-1]:
        found.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at //= 2
    return found


def expected(rows):
    """``leaf, subroot, root, proof`` of each row, in the rows' order of group, key and digest."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[name] = levels_of([leaf(r) for r in groups[name]])
    top = levels_of([trees[name][-1][0] for name in names])
    return [
        (row["doc_id"], trees[name][0][k], trees[name][-1][0], top[-1][0], digest(*siblings_of(trees[name], k), *siblings_of(top, g)))
        for g, name in enumerate(names) for k, row in enumerate(groups[name])
    ]


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *map(str, r[1:])))


def test_tree_of_several_stages_and_groups(spark):
    """9,001 rows need two stages of blocks; other groups have one row, a null name, or repeated rows."""
    rows = [(k, f"text {k}", "en", "clash", 7) for k in range(9001)]
    rows += [(k, "x" * (k % 3) or None, None, None, None) for k in range(20000, 20005)] + [(30000, "é" * 100_000, "de", None, 1)]
    rows += [(40000, "same", "é", None, 1)] * 3 + [(None, "no key", "é", None, 1), (None, None, "é", None, 1)]
    docs, folder = spark.createDataFrame(rows, SCHEMA).repartition(7), work_dir(spark, "manifest")
    manifest.write_manifest(docs, folder, COLUMNS)
    got = manifest.verify_rows(docs, folder, COLUMNS).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert order(tuple(r)[:5] for r in got) == order(expected(docs.collect()))

    changed = docs.selectExpr("doc_id", "if(doc_id = 17, 'other', text) text", "if(doc_id = 18, 'fr', lang) lang").where("doc_id < 50")
    bad = {r["doc_id"]: r for r in manifest.verify_rows(changed, folder, COLUMNS).where("not verified").collect()}
    assert set(bad) == {17, 18} and bad[18]["leaf"] is None
    assert bad[17]["leaf"] == leaf({"doc_id": 17, "lang": "en", "text": "text 17"}) and bad[17]["folded_root"] != bad[17]["root"]


def test_empty_table(spark):
    docs, folder = spark.createDataFrame([], SCHEMA), work_dir(spark, "manifest")
    manifest.write_manifest(docs, folder, COLUMNS)
    assert manifest.verify_rows(docs, folder, COLUMNS).isEmpty() and manifest.proofs(spark, folder).isEmpty()


@pytest.mark.parametrize("height", range(8))
def test_every_node_has_its_own_place(height):
    found = np.concatenate([manifest.places(height, d, np.arange(1 << d)) for d in range(height + 1)])
    assert sorted(found.tolist()) == list(range((2 << height) - 1))


def test_a_subtree_below_half_the_height_is_one_stretch():
    for root in range(16):  # eight levels: the upper four, then sixteen subtrees of four
        nodes = [int(p) for d in range(4) for p in manifest.places(7, 4 + d, np.arange(root << d, (root + 1) << d))]
        assert sorted(nodes) == list(range(15 + 15 * root, 30 + 15 * root))
