"""Finds benchmark items in documents, also with other numbers, names and units.

Items and documents are turned into templates: each number, unit and name (a capitalised word
within a sentence) becomes a placeholder of its type. A number keeps its separators (7.5 or 1,200), a
unit may touch its number (75km), and names side by side are one. Runs of eight template words are
hashed and joined; an item with fewer words is one run of its own length. A document that holds enough of an item's runs leaks it, provided the slots agree: wherever
the item repeats a value, the document must repeat one, too.

A document can have several variants of an item, so runs are judged by where they lie: those that
are shifted against the item by about as many words form one occurrence, and one that agrees is
enough. The first places of all runs, however far apart, are judged as one more occurrence, which
finds items with long insertions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.operators.dimensions import broadcast_if_small
from linkharvest.session import cut_lineage

WINDOW = 8
#: words that may be missing or inserted between the runs of one occurrence
DRIFT = 8
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|meters?|metres?|miles?|inch|inches|feet|pounds?|dollars?|euros?|percent"
#: characters that no text has after cleaning: they stand before names, and for each type of slot
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
#: and these stand for the separator within a number, and the space between two names
POINT, TIE = "\u0004", "\u0005"
_PLACES = 1 << 32


def _values(text: Column, units: str) -> Column:
    """The words of a text without punctuation, parted by single spaces; names are marked."""
    text = F.translate(F.coalesce(text, F.lit("")), NAME + NUMBER + UNIT + POINT + TIE, " " * 5)
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(text, rf"({NAME}[\p{{L}}\p{{N}}]+) (?={NAME})", "$1" + TIE)
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", POINT)
    text = F.regexp_replace(text, rf"(?<=\p{{N}})(?=(?:{units})(?![\p{{L}}\p{{N}}]))", " ")
    return F.trim(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{NAME}{POINT}{TIE}]+", " "))


def _template(values: Column, units: str) -> Column:
    text = F.regexp_replace(values, rf"{NAME}[^ ]+", NAME)
    text = F.regexp_replace(text, rf"(?<![^ ])\p{{N}}[\p{{N}}{POINT}]*(?![^ ])", NUMBER)
    return F.lower(F.regexp_replace(text, rf"(?<={NUMBER} )(?:{units})(?![^ ])", UNIT))


def _windows(template: Column, length: int = WINDOW) -> Column:
    """A hash for each run of ``length`` words; empty for shorter texts."""
    words = F.transform(F.split(template, " "), lambda w: F.xxhash64(w))
    runs = lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_) - (length - 1)), lambda i: F.xxhash64(F.slice(all_, i, length)))
    short = F.array().cast("array<bigint>")
    return F.flatten(F.transform(F.array(words), lambda all_: F.when(F.size(all_) >= length, runs(all_)).otherwise(short)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 50, units: str = UNITS) -> DataFrame:
    """``doc_id, item_id, share, same_values`` for each item of ``benchmark`` (``item_id, text``) that a
    document of ``docs`` (``doc_id, text``) holds.

    ``share`` is the part of the item's runs that its fullest occurrence has, at least ``percent`` %;
    ``same_values`` is false where it has other numbers, names or units. Null texts and ids are in
    no row, and items under eight words that are all numbers, names and units, which any values would
    fill, neither. Rows that repeat an id count as one document or item having all their texts.
    ``units`` is a pattern of the words that count as units after a number.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs, items = docs.select("doc_id", "text").where("doc_id is not null"), benchmark.select("item_id", "text").where("item_id is not null")
    items = items.select("item_id", _values(F.col("text"), units).alias("values"))
    items = cut_lineage(items.withColumn("template", _template(F.col("values"), units)), spark, "benchmark_items")
    runs = items.select("item_id", F.posexplode(_windows(F.col("template"))).alias("item_at", "run"))
    short = items.where(F.translate("template", NAME + NUMBER + UNIT + " ", "") != "").withColumn("n", F.size(F.split("template", " "))).where(F.col("n") < WINDOW)
    lengths = [r["n"] for r in short.select("n").distinct().collect()]  # at most seven
    for n in lengths:
        runs = runs.unionAll(short.where(F.col("n") == n).select("item_id", F.posexplode(_windows(F.col("template"), n))))
    runs = cut_lineage(runs, spark, "benchmark_runs")
    template = _template(_values(F.col("text"), units), units)
    seen = docs.select("doc_id", F.posexplode(_windows(template)).alias("doc_at", "run"))
    for n in lengths:
        seen = seen.unionAll(docs.select("doc_id", F.posexplode(_windows(template, n))))
    places = seen.join(broadcast_if_small(runs), "run").select("doc_id", "item_id", "item_at", "doc_at")
    places = cut_lineage(places, spark, "benchmark_places")
    sizes = runs.groupBy("item_id").agg(F.countDistinct("item_at").alias("runs"))
    enough = F.col("n") * 100 >= percent * F.col("runs")
    likely = places.select("doc_id", "item_id", "item_at").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n"))
    likely = likely.join(sizes, "item_id").where(enough).select("doc_id", "item_id", "runs")

    # around each shift, a run's place is the one that is shifted most alike; without one, the first
    shift = F.col("doc_at") - F.col("item_at")
    around = F.concat(F.sequence(shift - DRIFT, shift + DRIFT), F.array(F.lit(None).cast("int")))
    near = places.join(likely, ["doc_id", "item_id"]).withColumn("around", F.explode(around))
    far = F.coalesce(F.abs(shift - F.col("around")), F.col("doc_at")).cast("long")
    near = near.groupBy("doc_id", "item_id", "runs", "around", "item_at").agg(F.min(far * _PLACES + F.col("doc_at")).alias("place"))
    found = near.groupBy("doc_id", "item_id", "runs", "around").agg(
        F.count("*").alias("n"), F.min("place").alias("nearest"),
        F.collect_list(F.struct("item_at", (F.col("place") % _PLACES).cast("int").alias("doc_at"))).alias("places"),
    ).where(enough & (F.col("around").isNull() | (F.col("nearest") < _PLACES)))
    found = found.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct((F.col("n") / F.col("runs")).alias("share"), "places")).alias("occurrences"))
    found = cut_lineage(found, spark, "benchmark_hits")

    # the values in the slots of both, side by side
    items = items.select("item_id", F.split("values", " ").alias("item_words"), F.split("template", " ").alias("slots"))
    both = docs.join(broadcast_if_small(found), "doc_id").join(items, "item_id")
    steps = F.sequence(F.lit(0), F.lit(WINDOW - 1))

    # of names side by side the last one counts: a capital before a name need not belong to it
    value = lambda words, at: F.substring_index(F.get(words, at), NAME, -1)

    def pairs(places: Column, doc_words: Column) -> Column:
        in_slots = lambda p: F.filter(steps, lambda k: F.get("slots", p["item_at"] + k).isin(NAME, NUMBER, UNIT))
        values = lambda p, k: F.struct(value("item_words", p["item_at"] + k).alias("i"), value(doc_words, p["doc_at"] + k).alias("d"))
        return F.array_distinct(F.flatten(F.transform(places, lambda p: F.transform(in_slots(p), lambda k: values(p, k)))))

    words = F.array(F.split(_values(F.col("text"), units), " "))  # taken apart once for all occurrences
    judged = F.flatten(F.transform(words, lambda w: F.transform("occurrences", lambda o: F.struct(o["share"].alias("share"), pairs(o["places"], w).alias("pairs")))))
    both = both.select("doc_id", "item_id", F.explode(judged).alias("x")).select("doc_id", "item_id", "x.*")
    agree = F.size(F.array_distinct("pairs.i")) == F.size("pairs")
    same = F.forall("pairs", lambda p: p["i"].eqNullSafe(p["d"]))
    return both.where(agree).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max(same).alias("same_values"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``."""
    leaks = cut_lineage(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), docs.sparkSession, "leaking")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)
