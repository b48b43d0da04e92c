"""Jaccard similarity join of documents over their sets of word n-grams.

Two sets link when they share ``percent`` % of their union. Of a set with ``n`` members such a
partner holds at least ``o = ceil(percent * n / 100)``, so under one global order of all n-grams
the two share at least ``k`` of the first ``n - o + k`` members of each. Candidates come from that
in two ways:

* small sets emit every pair of their first ``n - o + 2`` members as a key (k = 2): many keys,
  which hardly ever meet by chance;
* large sets, and small ones that may match a large one, enter the inverted lists of their first
  ``n - o + 1`` members (k = 1), which are then scanned.

The boundary is the largest size for which enumerating pairs costs no more than scanning lists of
the mean length. The order puts rare n-grams first; it rests on counts over all documents in a
hashed table of fixed size, which only has to be the same everywhere, so no link depends on it.

In a list of near copies, all pairs would grow with the square of the group. So each list first
compares its members with its hub, the text with the most common n-grams, which is the one that
the copies came from; then only members in different components are still compared with each
other. Every pair that could join two components is verified on the whole sets.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.llm.components import connected_components
from linkharvest.llm.session import prepare
from linkharvest.llm.words import mix, shingle_sets
from linkharvest.session import cut_lineage

SLICES, SLICE = 64, 1 << 14
SHIFT = np.uint64(44)  # the upper 20 bits name one of SLICES * SLICE counters
HOT = 10_000
MAX_BOUNDARY = 64

_SETS = "doc_id long, n_shingles long, h1 long, h2 long, slice int, counts binary"
_POSTINGS = "key long, doc_id long, n int, pos int, common float, hot boolean"


def least_overlap(n, percent: int):
    """How many members of a set of ``n`` every partner holds at least."""
    return -(-percent * n // 100)


def _sets(n: int):
    def run(batches):
        counts = np.zeros(SLICES * SLICE, np.uint32)
        for batch in batches:
            sizes, h1, h2 = (np.zeros(batch.num_rows, t) for t in (np.int64, np.uint64, np.uint64))
            for row, own in shingle_sets(batch.column(1), n):
                sizes[row] = len(own)
                h1[row] = mix(own + np.uint64(1)).sum(dtype=np.uint64)
                h2[row] = mix(own ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)
                np.add.at(counts, (own >> SHIFT).astype(np.int64), 1)
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), none.cast(pa.int32()), none.cast(pa.binary())],
                names=["doc_id", "n_shingles", "h1", "h2", "slice", "counts"],
            )
        if counts.any():
            none = pa.nulls(SLICES).cast(pa.int64())
            parts = [x.tobytes() for x in counts.reshape(SLICES, SLICE)]
            yield pa.RecordBatch.from_arrays(
                [none] * 4 + [pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                names=["doc_id", "n_shingles", "h1", "h2", "slice", "counts"],
            )

    return run


def _add_counts(batches):
    total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(SLICE, np.uint32))
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            part, own = np.frombuffer(part.as_buffer(), np.uint32), total[k]
            np.minimum(own, np.uint32(2**32 - 1) - part, out=own)  # stays at the top instead of running over
            own += part
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["slice", "counts"]
        )


def _counters(sets: DataFrame) -> np.ndarray:
    """The counters over all documents: 4 MB, whatever the corpus."""
    parts = sets.where("slice is not null").select("slice", "counts")
    kind = "slice int, counts binary"
    merged = parts.mapInArrow(_add_counts, kind).repartition(SLICES, "slice").mapInArrow(_add_counts, kind)
    counts = np.zeros((SLICES, SLICE), np.uint32)
    for row in merged.collect():
        counts[row["slice"]] += np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def boundary(counts: np.ndarray, percent: int) -> int:
    """The largest set size for which pairs of n-grams are enumerated. The mean list length is
    that of the rarest n-grams, since those are the ones whose lists are scanned."""
    seen = np.sort(counts[counts > 0]).astype(float)
    if not len(seen):
        return 0
    rare = seen[np.cumsum(seen) <= max(seen[0], (100 - percent) / 100 * seen.sum())]
    length = (rare**2).sum() / rare.sum()
    sizes = np.arange(1, MAX_BOUNDARY + 1)
    first = sizes - least_overlap(sizes, percent) + 1
    cheaper = first * (first + 1) / 2 <= first * (1 + length)
    return int(sizes[cheaper].max(initial=0))


def _postings(n: int, percent: int, counters, bound: int):
    def run(batches):
        counts = counters.value
        levels = (4 * np.log2(1 + counts.astype(np.float32))).astype(np.uint8)
        hot = counts > HOT
        for batch in batches:
            docs = batch.column(0).to_pylist()
            out = []
            for row, own in shingle_sets(batch.column(1), n):
                size = len(own)
                if docs[row] is None or size < 2:
                    continue
                at = (own >> SHIFT).astype(np.int64)
                level = levels[at]
                first = size - least_overlap(size, percent) + 1
                order = np.argsort((level.astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8)), kind="stable")[: first + 1]
                common, keys, heavy = float(level.mean()), own[order], hot[at[order]]
                if size > bound or 100 * size > percent * bound:
                    out.append((keys[:first], row, size, np.arange(first), common, heavy[:first]))
                if size <= bound:
                    i, j = np.triu_indices(len(keys), 1)
                    pairs = mix(np.minimum(keys[i], keys[j]) * np.uint64(0x9E3779B97F4A7C15) + np.maximum(keys[i], keys[j]))
                    out.append((pairs, row, size, np.zeros(len(i), np.int64), common, heavy[i] & heavy[j]))
            if out:
                keys, rows, sizes, pos, common, heavy = zip(*out)
                lengths = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(np.repeat([docs[r] for r in rows], lengths), pa.int64()),
                        pa.array(np.repeat(sizes, lengths), pa.int32()),
                        pa.array(np.concatenate(pos), pa.int32()),
                        pa.array(np.repeat(common, lengths), pa.float32()),
                        pa.array(np.concatenate(heavy)),
                    ],
                    names=["key", "doc_id", "n", "pos", "common", "hot"],
                )

    return run


def _linked(n: int, percent: int):
    def run(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for (row, a), (_, b) in zip(shingle_sets(batch.column(2), n), shingle_sets(batch.column(3), n)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[row] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return run


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id`` long, ``text``).

    ``n_shingles`` is the size of the row's n-gram set (A-Z taken as a-z; fewer than ``n`` words
    make one n-gram). ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included. Null and blank texts have no set and link with nothing. Rows that share a ``doc_id``
    are one document, which links when any of its texts does. A null ``doc_id`` keeps its
    ``n_shingles`` and gets a null component. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select("doc_id", "text")
    sets = cut_lineage(docs.mapInArrow(_sets(n), _SETS), spark, "ngram_sets")
    counts = _counters(sets)
    rows = sets.where("slice is null").select("doc_id", "n_shingles", "h1", "h2")

    # equal sets first: the smallest id stands for all of them
    full = rows.where("n_shingles > 0 and doc_id is not null")
    equal = full.groupBy("h1", "h2", "n_shingles").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"))
    copies = full.join(equal.where("rep <> last"), ["h1", "h2", "n_shingles"]).select("doc_id", "rep").distinct()
    copies = cut_lineage(copies, spark, "ngram_copies")

    # keys that two documents hold at least; hot ones are known to be, and are not gathered to be counted
    bound = boundary(counts, percent)
    postings = docs.mapInArrow(_postings(n, percent, spark.sparkContext.broadcast(counts), bound), _POSTINGS)
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(4096))).otherwise(F.lit(0))
    shared = (
        postings.withColumn("salt", salt)
        .withColumn("holders", F.count("*").over(Window.partitionBy("key", "salt")))
        .where("hot or holders > 1")
        .join(copies, "doc_id", "left")
        .groupBy("key", F.coalesce("rep", "doc_id").alias("doc"))
        .agg(F.first("n").alias("n"), F.min("pos").alias("pos"), F.max("common").alias("common"))
    )
    shared = cut_lineage(shared, spark, "ngram_lists")
    hubs = shared.groupBy("key").agg(
        F.max(F.struct("common", (-F.col("doc")).alias("doc"), "n")).alias("hub"), F.count("*").alias("members")
    ).where("members > 1").select("key", (-F.col("hub.doc")).alias("hub"), F.col("hub.n").alias("hub_n"))
    lists = cut_lineage(shared.join(hubs, "key"), spark, "ngram_lists")
    wanted = lists.select(F.col("doc").alias("doc_id")).distinct()
    texts = cut_lineage(docs.join(wanted, "doc_id", "left_semi"), spark, "ngram_texts")

    def verified(pairs: DataFrame) -> DataFrame:
        a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(_linked(n, percent), "a long, b long")

    alike = lambda x, y: (100 * F.least(x, y) >= percent * F.greatest(x, y))
    to_hub = lists.where((F.col("doc") != F.col("hub")) & alike(F.col("n"), F.col("hub_n"))).select(
        F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")
    ).distinct()
    links = cut_lineage(verified(to_hub), spark, "ngram_links")
    near = cut_lineage(connected_components(spark, links), spark, "ngram_components")

    # what may still join two components: members of one list that lie in different ones
    parts = lists.join(near, lists["doc"] == near["node"], "left").select(
        "key", "doc", "n", "pos", "hub", F.coalesce("component", "doc").alias("part")
    )
    split = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("key")
    parts = cut_lineage(parts.join(split, "key", "left_semi"), spark, "ngram_parts")
    x, y = parts.alias("x"), parts.alias("y")
    left = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    rest = x.join(y, "key").where(
        (F.col("x.doc") < F.col("y.doc"))
        & (F.col("x.part") != F.col("y.part"))
        & (F.col("x.doc") != F.col("x.hub")) & (F.col("y.doc") != F.col("y.hub"))
        & alike(F.col("x.n"), F.col("y.n"))
        & ((100 + percent) * left >= percent * (F.col("x.n") + F.col("y.n")))
    ).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()
    links = links.unionByName(verified(rest))
    found = connected_components(spark, links)

    heads = rows.join(copies, "doc_id", "left").withColumn("head", F.coalesce("rep", "doc_id"))
    return heads.join(found, heads["head"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` of each of the
    :func:`ngram_components`. Documents without words, and without an id, all stay."""
    spark = docs.sparkSession
    groups = ngram_components(docs, n, percent)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_gone_id")).distinct()
    gone = cut_lineage(gone, spark, "near_copies")
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")
