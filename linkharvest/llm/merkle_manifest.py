"""A hash tree over a dataset: one root that names every document, and a short proof for each.

Each document is a leaf. The leaves of a group (a language, say) are paired in order of their ids,
level by level, and the groups' roots are paired likewise. A node is the SHA-256 of its children's
hex digests; a node without a partner is hashed alone.

The tree is stored in blocks: aligned subtrees of at most 4,096 leaves, each built by one task. The
roots of a stage's blocks are the leaves of the next stage. A block is one binary value in van Emde
Boas order: the upper half of its levels first, then each subtree below, every part laid out in the
same way. A path from leaf to root so stays within few stretches of memory at any cache size, and
places follow from arithmetic alone.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.operators.numbering import global_row_number, keyed_row_number
from linkharvest.session import cut_lineage

LEVELS = 12
_DIGEST = 32
_BLOCK = "tree string, size long, block long, names array<string>, root binary, nodes binary"
_PROOF = "tree string, place long, name string, leaf binary, path binary, subroot string, root string"
_VERDICT = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
_NONE, _LEFT, _RIGHT = b"-", b"<", b">"


def places(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (0 is the root) lie in a block whose leaves are
    on level ``height``."""
    levels, out = height + 1, np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        out += (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return out


@lru_cache(maxsize=LEVELS + 1)
def _offsets(height: int) -> list[list[int]]:
    """Byte offsets of a block's nodes by level, the leaves first."""
    return [(places(height, d, np.arange(1 << d)) * _DIGEST).tolist() for d in range(height, -1, -1)]


def block_height(size: int) -> int:
    """Levels above the leaves in each block of a tree with ``size`` leaves on this stage."""
    return min((size - 1).bit_length(), LEVELS)


def fill_block(leaves: list[bytes], height: int) -> bytearray:
    """All nodes over ``leaves`` in van Emde Boas order; places without a node are zero."""
    offsets, nodes = _offsets(height), bytearray(_DIGEST * ((2 << height) - 1))
    level = leaves
    for depth in range(height + 1):
        for at, digest in zip(offsets[depth], level):
            nodes[at : at + _DIGEST] = digest
        if depth < height:
            texts = [d.hex() for d in level] + [""] * (len(level) % 2)
            level = [sha256((a + b).encode()).digest() for a, b in zip(texts[::2], texts[1::2])]
    return nodes


def siblings(nodes: bytes, height: int, count: int, leaf: int) -> bytes:
    """The path of a block's ``leaf`` up to its root: for each level ``<`` or ``>`` and the digest of
    the node to its left or right, or ``-`` where it is alone."""
    steps = []
    for offsets in _offsets(height)[:-1]:
        other = leaf ^ 1
        if other < count:
            steps.append((_LEFT if other < leaf else _RIGHT) + nodes[offsets[other] : offsets[other] + _DIGEST])
        else:
            steps.append(_NONE)
        leaf, count = leaf >> 1, (count + 1) >> 1
    return b"".join(steps)


def fold(leaf: str, path: bytes) -> str:
    """The root that ``leaf`` has with the siblings of ``path``, as hex digests."""
    at = 0
    while at < len(path):
        side = path[at : at + 1]
        if side == _NONE:
            at, text = at + 1, leaf
        else:
            other = path[at + 1 : at + 1 + _DIGEST].hex()
            at, text = at + 1 + _DIGEST, other + leaf if side == _LEFT else leaf + other
        leaf = sha256(text.encode()).hexdigest()
    return leaf


def path_digest(path: bytes) -> str:
    """SHA-256 of all digests of a path, in hex and in order."""
    at, found = 0, []
    while at < len(path):
        if path[at : at + 1] == _NONE:
            at += 1
        else:
            found.append(path[at + 1 : at + 1 + _DIGEST].hex())
            at += 1 + _DIGEST
    return sha256("".join(found).encode()).hexdigest()


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, ``:`` and itself; null is ``-``."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def _tree(group: str) -> Column:
    """A name that sorts like the group, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _build(batches):
    for batch in batches:
        for row in batch.to_pylist():
            members = row["members"]
            nodes = bytes(fill_block([m["digest"] for m in members], block_height(row["size"])))
            yield pa.RecordBatch.from_arrays([
                pa.array([row["tree"]]), pa.array([row["size"]]), pa.array([row["block"]]), pa.array([[m["name"] for m in members]], pa.list_(pa.string())),
                pa.array([nodes[:_DIGEST]]), pa.array([nodes]),
            ], names=["tree", "size", "block", "names", "root", "nodes"])


def _write_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Writes the blocks over ``nodes`` (``tree, size, place, name, digest``), then those over their
    roots, until each tree has one root; returns these as ``tree, root``."""
    spark, stage = nodes.sparkSession, 0
    while True:
        member = F.struct("place", "name", "digest")
        blocks = nodes.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members"))
        blocks.mapInArrow(_build, _BLOCK).write.mode("errorifexists").parquet(f"{folder}/stage={stage}")
        split = spark.read.parquet(f"{folder}/stage={stage}").where(F.col("size") > 1 << LEVELS)
        if split.isEmpty():
            return spark.read.parquet(folder).where(F.col("size") <= 1 << LEVELS).select("tree", "root")
        above = F.shiftright(F.col("size") + ((1 << LEVELS) - 1), LEVELS)
        nodes = split.select("tree", above.alias("size"), F.col("block").alias("place"), F.lit(None).cast("string").alias("name"), F.col("root").alias("digest"))
        stage += 1


def write_manifest(docs: DataFrame, folder: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> None:
    """Writes the tree over ``docs`` into a new ``folder``, with ``columns`` of each row as its leaf.

    Groups are ordered by name, null first, and rows in a group by ``key``, null first. Rows that
    repeat a key follow each other by digest; equal rows are separate leaves. Other columns are
    ignored. An empty table gives an empty manifest. An existing folder is refused.
    """
    spark = docs.sparkSession
    prepare(spark)
    leaves = docs.select(_tree(group).alias("tree"), F.col(key).alias("key"), F.unhex(row_digest(columns)).alias("digest"))
    leaves = cut_lineage(leaves, spark, "leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    # a group can hold most of the rows, so it is numbered across many tasks
    placed = keyed_row_number(spark, leaves, ["tree"], [F.asc_nulls_first("key"), "digest"], "place", max_window_group=0)
    nodes = placed.join(sizes, "tree").select("tree", "size", "place", F.col("key").cast("string").alias("name"), "digest")
    roots = global_row_number(spark, _write_trees(nodes, f"{folder}/groups"), ["tree"], "place")
    _write_trees(roots.select(F.lit("").alias("tree"), F.lit(roots.count()).cast("long").alias("size"), "place", F.col("tree").alias("name"), F.col("root").alias("digest")), f"{folder}/top")


def _paths(batches):
    for batch in batches:
        for row in batch.to_pylist():
            height, names, nodes, first = block_height(row["size"]), row["names"], row["nodes"], row["block"] << LEVELS
            same = lambda column: pa.array([row[column]] * len(names), pa.string())
            leaves = [nodes[at : at + _DIGEST] for at in _offsets(height)[0][: len(names)]]
            paths = [siblings(nodes, height, len(names), k) + row["above"] for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([
                same("tree"), pa.array(range(first, first + len(names)), pa.int64()), pa.array(names, pa.string()),
                pa.array(leaves, pa.binary()), pa.array(paths, pa.binary()), same("subroot"), same("root"),
            ], names=["tree", "place", "name", "leaf", "path", "subroot", "root"])


def _read_paths(stored: DataFrame, ends: DataFrame | None) -> DataFrame:
    """The path of every leaf of the trees in ``stored``. ``ends`` has what follows at each tree's root."""
    paths, own = None, F.lower(F.hex("root"))
    for stage in range(stored.agg(F.max("stage")).first()[0] or 0, -1, -1):
        blocks = stored.where(F.col("stage") == stage)
        last = blocks.where(F.col("size") <= 1 << LEVELS).select("tree", "size", "block", "names", "nodes", own.alias("subroot"))
        last = last.withColumn("above", F.lit(b"")).withColumn("root", F.col("subroot")) if ends is None else last.join(ends, "tree")
        if paths is not None:
            upper = paths.select("tree", F.col("place").alias("block"), "subroot", F.col("path").alias("above"), "root")
            last = last.unionByName(blocks.where(F.col("size") > 1 << LEVELS).select("tree", "size", "block", "names", "nodes").join(upper, ["tree", "block"]))
        paths = last.mapInArrow(_paths, _PROOF)
    return paths


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """``tree, place, name, leaf, path, subroot, root`` for every document of a manifest: its group,
    place and key, its digest, the siblings that lead from it to the root of all, and the roots."""
    prepare(spark)
    groups = _read_paths(spark.read.parquet(f"{folder}/top"), None)
    ends = groups.select(F.col("name").alias("tree"), F.col("path").alias("above"), "root")
    return _read_paths(spark.read.parquet(f"{folder}/groups"), ends)


def _fold(batches):
    for batch in batches:
        now, leaf, path, subroot, root = (c.to_pylist() for c in batch.columns[1:])
        folded = [None if p is None else fold(n, p) for n, p in zip(now, path)]
        columns = [
            [None if x is None else x.hex() for x in leaf], subroot, root, [None if p is None else path_digest(p) for p in path], folded,
        ]
        verified = pa.array([f is not None and f == r for f, r in zip(folded, root)], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.string()) for c in columns], verified],
            names=[batch.schema.names[0], "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
        )


def verify_rows(docs: DataFrame, folder: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Checks each row of ``docs`` against the manifest in ``folder``, which was written with the same
    ``columns``, ``key`` and ``group``.

    Returns the key, ``leaf`` as stored, ``subroot``, ``root``, ``proof_sha256`` (over the siblings),
    ``folded_root`` (from the row as it is now) and ``verified``. A row whose group and key the
    manifest lacks has nulls and isn't verified. Rows that repeat a key are matched in order of
    their digests.
    """
    spark = docs.sparkSession
    prepare(spark)
    now = docs.select(F.col(key).alias("key"), _tree(group).alias("tree"), F.col(key).cast("string").alias("name"), row_digest(columns).alias("now"))
    now = now.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "name").orderBy("now")))
    known = proofs(spark, folder)
    known = known.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "name").orderBy("place")))
    known = known.select(F.col("tree").alias("_tree"), F.col("name").alias("_name"), F.col("copy").alias("_copy"), "leaf", "path", "subroot", "root")
    on = (F.col("tree") == F.col("_tree")) & F.col("name").eqNullSafe(F.col("_name")) & (F.col("copy") == F.col("_copy"))
    found = now.join(known, on, "left").select(F.col("key").alias(key), "now", "leaf", "path", "subroot", "root")
    return found.mapInArrow(_fold, f"`{key}` {docs.schema[key].dataType.simpleString()}, {_VERDICT}")
