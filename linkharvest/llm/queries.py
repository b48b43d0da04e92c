"""Whole jobs over a folder of tables: each function takes ``(spark, data_dir)``.

The tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.llm import host_reputation, line_dedup, mixture_packing, ngram_join, periodic_runs, prefix_counts, repetition, secret_scan, templates, token_files, warc_shards
from linkharvest.session import work_dir
from linkharvest.sources.tables import read_table

ALLOWED = ["example.net/en/", "org/fr/"]
BLOCKED = ["net/", "example.com/de/"]


def tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return ngram_join.ngram_components(read_table(spark, data_dir, "documents"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the repetition rules for every document."""
    return repetition.repetition_report(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC files and lists the records read back from them."""
    folder = work_dir(spark, "page_archives")
    warc_shards.write_page_archives(read_table(spark, data_dir, "pages"), folder)
    return warc_shards.read_page_archives(spark, folder)


def token_archive(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids and lists each one's place and checksum, read back."""
    folder = work_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1)
    return token_files.token_file_index(spark, folder)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page's URL by the rules and by its host's reputation."""
    pages = host_reputation.label_pages(read_table(spark, data_dir, "pages"))
    return host_reputation.judge_urls(pages, ALLOWED, BLOCKED)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier one up to a word."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a hash of what the fixed patterns find."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names and units."""
    return templates.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 1,024 tokens with an even mixture of sources."""
    return mixture_packing.pack_mixture(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=0)


def token_counts(spark: SparkSession, data_dir: str, limit: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and how many of its characters fit within ``limit`` tokens."""
    found = prefix_counts.prefix_counts(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))
    n_tokens = prefix_counts.tokens_in(F.col("counts"))
    return found.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"), prefix_counts.chars_within(F.col("counts"), limit).alias("chars_within"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs, the longest one, and hashes of all runs and
    of the text without their repeated periods. Without runs, the longest one is null."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic runs of all documents, as digests."""
    return run_digests(read_table(spark, data_dir, "documents"))
