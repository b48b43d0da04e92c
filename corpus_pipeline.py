"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept. Between
stages the documents are written to the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.llm import line_dedup, mixture_packing, ngram_join, queries, repetition, templates
from linkharvest.session import cut_lineage
from linkharvest.sources.tables import read_table


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are short or repeat themselves."""
    return repetition.drop_repetitive(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that an earlier document or line has, up to a word."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return templates.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return mixture_packing.pack_mixture(docs, queries.tokenizer_path("byte_bpe_50k.json", None), end_id=0)


STAGES = [
    ("quality rules", keep_unrepetitive),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), spark, name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
