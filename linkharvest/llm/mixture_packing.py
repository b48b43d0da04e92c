"""Packing token sequences so that every sequence has the same mixture of sources.

Each source is a queue of token ids with a target share. A round serves a sequence's worth of
tokens (or several), and each source is owed its share of them; what it gets too little or too much
is its deficit, which the next round carries on. Always the source whose next token is most overdue
is served, so after any number of tokens no source is ahead or behind by more than about one. When
a queue runs dry, the others go on in proportion to their own shares, until all tokens are packed.
How much each queue has given before any round therefore follows from lengths and shares alone:
every task starts at its own documents with the right deficits, without knowing the rounds before.

A round lays its sources side by side and is cut into sequences; only the very last sequence of
the corpus can be short.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.llm.encoder import encoder
from linkharvest.llm.session import prepare
from linkharvest.operators.dimensions import broadcast_if_small
from linkharvest.session import cut_lineage, work_dir

#: with more queues than this, rounds are worked out one by one
MANY_QUEUES = 64

_QUEUED = "doc_id long, source string, task int, task_start long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


class Mixture:
    """How much of each queue has been served before each round."""

    def __init__(self, totals: list[int], round_tokens: int, shares: list[float] | None = None):
        self.totals, self.round_tokens, self.total = totals, round_tokens, sum(totals)
        self.shares = shares or totals
        self.served = lru_cache(maxsize=4096)(self._served)
        # until each queue runs dry: the time, the tokens served by then, and the shares left after it
        self.dry, time, tokens, left = [(0.0, 0.0, float(sum(self.shares)))], 0.0, 0.0, float(sum(self.shares))
        by_end = sorted((n / share, share) for n, share in zip(totals, self.shares))
        for k, (end, share) in enumerate(by_end):
            tokens, time, left = tokens + (end - time) * left, end, sum(x for _, x in by_end[k + 1 :])
            self.dry.append((time, tokens, left))

    def _served(self, rounds: int) -> tuple[int, ...]:
        # token j of a queue with share s is due at (j + 1/2) / s; the first `wanted` due tokens have been served
        wanted = min(rounds * self.round_tokens, self.total)
        if wanted == self.total:
            return tuple(self.totals)
        sure = max(0, wanted - len(self.totals))
        time, tokens, left = self.dry[max(0, bisect_right(self.dry, sure, key=lambda x: x[1]) - 1)]
        early = time + (sure - tokens) / left if left else time
        given = [min(n, max(0, ceil(s * early - 0.5))) for n, s in zip(self.totals, self.shares)]
        due = [((g + 0.5) / s, k) for k, (g, n, s) in enumerate(zip(given, self.totals, self.shares)) if g < n]
        heapq.heapify(due)
        for _ in range(wanted - sum(given)):
            _, k = due[0]
            given[k] += 1
            if given[k] < self.totals[k]:
                heapq.heapreplace(due, ((given[k] + 0.5) / self.shares[k], k))
            else:
                heapq.heappop(due)
        return tuple(given)

    def served_before(self, rounds: np.ndarray) -> np.ndarray:
        """:attr:`served` of many rounds, one row each."""
        if len(self.totals) > MANY_QUEUES:
            return np.array([self.served(k) for k in rounds.tolist()], np.int64).reshape(len(rounds), -1)
        wanted, totals, shares = np.minimum(rounds * self.round_tokens, self.total), np.array(self.totals), np.array(self.shares)
        times, tokens, left = (np.array(x) for x in zip(*self.dry))
        sure = np.maximum(wanted - len(totals) // 2 - 1, 0)  # rounding adds half a token a queue at most
        at = np.maximum(np.searchsorted(tokens, sure, "right") - 1, 0)
        early = times[at] + np.divide(sure - tokens[at], left[at], out=np.zeros(len(at)), where=left[at] > 0)
        given = np.clip(np.ceil(shares * early[:, None] - 0.5), 0, totals).astype(np.int64)
        given[wanted == self.total] = totals
        more = wanted - given.sum(axis=1)
        due = np.where(given < totals, (given + 0.5) / shares, np.inf)
        for step in range(int(more.max(initial=0))):
            rows = np.flatnonzero(more > step)
            queue = due[rows].argmin(axis=1)
            given[rows, queue] += 1
            due[rows, queue] = np.where(given[rows, queue] < totals[queue], (given[rows, queue] + 0.5) / shares[queue], np.inf)
        return given

    def _rounds(self, queues: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """About the rounds in which the queues' tokens are served."""
        ends, served, left = (np.array(x) for x in zip(*self.dry))
        due = (tokens + 0.5) / np.array(self.shares)[queues]
        at = np.maximum(np.searchsorted(ends, due, "right") - 1, 0)
        return ((served[at] + (due - ends[at]) * left[at]) / self.round_tokens).astype(np.int64)

    def places(self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """``document, taken, place, count``: the runs into which documents are cut, and where they lie
        in the packed corpus. A document has ``sizes`` tokens of its queue from ``starts`` on."""
        # no queue is ahead or behind by more than about one token, so the estimate is off by little
        spare = 2 + 2 * len(self.totals) // self.round_tokens
        first = np.maximum(self._rounds(queues, starts) - spare, 0)
        counts = self._rounds(queues, starts + sizes - 1) + spare + 1 - first
        doc = np.repeat(np.arange(len(starts)), counts)
        rounds = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + first[doc]
        own, row = np.unique(rounds, return_inverse=True)
        bounds = np.unique(np.concatenate([own, own + 1]))
        served = self.served_before(bounds)
        before, after = served[np.searchsorted(bounds, own)], served[np.searchsorted(bounds, own + 1)]
        aside = np.cumsum(after - before, axis=1) - (after - before)
        queue = queues[doc]
        begin, end = np.maximum(before[row, queue], starts[doc]), np.minimum(after[row, queue], (starts + sizes)[doc])
        place = rounds * self.round_tokens + aside[row, queue] + begin - before[row, queue]
        some = end > begin
        if (end - begin)[some].sum() != sizes.sum():
            raise AssertionError("a document's tokens lie outside the rounds searched")
        return doc[some], (begin - starts[doc])[some], place[some], (end - begin)[some]


def _queue(tokenizer: str, end_id: int, literal: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        task, sizes, tokens = TaskContext.get().partitionId(), {}, encoder(tokenizer, literal)
        for batch in batches:
            sources = batch.column(2).to_pylist()
            ids = [tokens.encode(text.as_py()) + end for text in batch.column(1)]
            starts = []
            for source, own in zip(sources, ids):
                starts.append(sizes.get(source, 0))
                sizes[source] = starts[-1] + len(own) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sources, pa.string()), pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "source", "task", "task_start", "doc_tokens", "ids"],
            )

    return run


def _pack(names: list[str], totals: list[int], shares: list[float], length: int, round_sequences: int):
    def run(batches):
        mixture, queues = Mixture(totals, length * round_sequences, shares), {name: k for k, name in enumerate(names)}
        for batch in batches:
            if not batch.num_rows:
                continue
            queue = np.array([queues[s] for s in batch.column(1).to_pylist()])
            starts, sizes = (batch.column(k).to_numpy() for k in (2, 3))
            doc, taken, place, count = mixture.places(queue, starts, sizes)
            # a round of several sequences is cut between them
            parts = (place % length + count - 1) // length + 1
            run_of = np.repeat(np.arange(len(doc)), parts)
            nth = np.arange(len(run_of)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = np.maximum((place // length)[run_of] * length + nth * length, place[run_of])
            end = np.minimum((place // length)[run_of] * length + (nth + 1) * length, (place + count)[run_of])
            doc, taken = doc[run_of], taken[run_of] + begin - place[run_of]

            ids = batch.column(4)
            bounds, raw = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset :], memoryview(ids.buffers()[2])
            at = bounds[doc].astype(np.int64) + 4 * taken
            sums = [zlib.crc32(raw[a:z]) for a, z in zip(at.tolist(), (at + 4 * (end - begin)).tolist())]
            columns = [taken, end - begin, sums, sizes[doc], begin // length, begin % length]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *[pa.array(c, pa.int64()) for c in columns], batch.column(1).take(pa.array(doc))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
            )

    return run


def pack_mixture(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, round_sequences: int = 1, targets: dict[str, float] | None = None,
    literal: bool = False,
) -> DataFrame:
    """Where every token of ``docs`` (``doc_id``, ``text``, ``source``) lies in sequences of ``length``.

    One row for each piece of a document: ``start`` and ``length`` within its ids (the text's and
    ``end_id``), their checksum, and ``sequence_id`` and ``offset``. Each round of
    ``round_sequences`` sequences holds the sources in proportion to ``targets``, which are above 0; a
    source without a target has its share of the corpus's tokens (0 to 1) for one. A null text is
    empty and has the end id alone; null and empty sources share a queue; repeated rows are packed
    each on their own. The table of sources, which every task gets, is one row for each source.
    With ``literal``, special tokens' markers in a text are encoded like other characters.
    """
    if any(not share > 0 for share in (targets or {}).values()):
        raise ValueError("target shares must be above 0")
    spark = docs.sparkSession
    prepare(spark)
    folder = work_dir(spark, "token_queues")
    docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source")).mapInArrow(
        _queue(tokenizer, end_id, literal), _QUEUED
    ).write.option("compression", "zstd").parquet(folder)
    queued = spark.read.parquet(folder)
    parts = queued.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut_lineage(parts.select("source", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), spark, "token_queue_parts")
    totals = sorted((r["source"], r["n"]) for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect())
    # unshuffled, each task's documents stand close together in all queues and share their rounds
    placed = queued.join(broadcast_if_small(parts.drop("n")), ["source", "task"]).select(
        "doc_id", "source", (F.col("before") + F.col("task_start")).alias("start"), "doc_tokens", "ids"
    )
    whole = sum(n for _, n in totals)
    shares = [(targets or {}).get(s, n / whole) for s, n in totals]
    return placed.mapInArrow(_pack([s for s, _ in totals], [n for _, n in totals], shares, length, round_sequences), PIECES)
