"""Removes lines that say what an earlier line of the corpus says, up to one word.

Equal lines are matched at any length. Lines of ``min_words`` or more, eight by default, are also
matched when they are near; in a shorter one, another word makes another statement. In scripts that are written without
spaces between words, each character counts as a word.

Two lines are near when inserting, deleting or replacing one word turns one into the other. Every
line emits its neighbourhood as hashed keys: what remains without each of its words, and what it is
with a gap at each place. Near lines share a key, and all lines that share one are near, so each key
only keeps its earliest line and no pairs are formed. A key joins a hash of the words before the
place, numbered from the left, with one of those after it, numbered from the right; both come from
running sums, so a key costs the same however long the line is.

One changed word leaves the first or the last half of a line as it was, so only lines that share
either with another line enter the neighbourhood join. The halves are rounded down to 4, 8, 16 ...
words, and a line whose half is longer than that of a line with one word less goes by both. Of
these lines, one word changes one quarter at most: those that share the other three with a line of
the same length, or one word more or less, only emit keys for words in the quarter that may differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.session import cut_lineage

MIN_WORDS = 8
PLACE = "decimal(38,0)"
HALVES = ["head", "tail", "less_head", "less_tail"]
_LINES = 1 << 32
_STEP = 64
# these scripts all lie beyond U+0E00; testing that first spares most characters the rest
_UNSPACED = r"(?=[\x{0E00}-\x{10FFFF}])[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]\p{M}*"


def _words(line: Column) -> Column:
    ascii_only = F.octet_length(line) == F.length(line)
    line = F.when(ascii_only, line).otherwise(F.regexp_replace(line, _UNSPACED, " $0 "))
    return F.split(F.trim(F.translate(F.lower(line), "\t\r\x0b\f", "    ")), " +")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and the words of each line that is not blank."""
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^ \t\r\x0B\f]")).select("doc_id", "line_no", _words(F.col("line")).alias("words"))


def _place() -> Column:
    return (F.col("doc_id").cast(PLACE) * F.lit(_LINES) + F.col("line_no")).cast(PLACE)


def _halves(words: Column, min_words: int) -> list[Column]:
    """Hashes of both halves of a line, and of those that a line with one word less would have;
    null for lines that are too short to be near another."""
    rounded = lambda n: F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.lit(min_words), n) / 2))).cast("int")
    own, less = rounded(F.size(words)), rounded(F.size(words) - 1)
    ends = lambda n: [F.xxhash64(F.lit("head"), n, F.slice(words, F.lit(1), n)), F.xxhash64(F.lit("tail"), n, F.slice(words, F.size(words) - n + 1, n))]
    long = F.size(words) >= min_words
    return [F.when(long, x) for x in ends(own)] + [F.when(long & (own != less), x) for x in ends(less)]


def _quarters(words: Column) -> Column:
    """``key, low, high, gap`` for each three quarters that a near line can share: a hash of the words
    before and after, and the places in between (0 is before the first word). Lines of ``size - 1``
    words, which have a gap there, and of ``size`` meet in the keys made for ``size``."""
    n = F.size(words)

    def keys(size: Column, gap: bool) -> Column:
        s = F.floor((size - 1) / 4).cast("int")
        return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.struct(
            F.xxhash64(size, k, F.slice(words, F.lit(1), k * s), F.slice(words, n - (3 - k) * s + 1, (3 - k) * s)).alias("key"),
            (k * s).alias("low"), (n - (3 - k) * s - (0 if gap else 1)).alias("high"), F.lit(gap).alias("gap"),
        ))

    return F.concat(keys(n, False), keys(n + 1, True))


def _total(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _running(hashes: Column) -> Column:
    """Totals of the first 0, 64, 128 ... hashes."""
    more = lambda sums, k: F.concat(sums, F.array(F.element_at(sums, -1).bitwiseXOR(_total(F.slice(hashes, (k - 1) * _STEP + 1, F.lit(_STEP))))))
    none = F.array(F.lit(0).cast("long"))
    return F.when(F.size(hashes) < _STEP, none).otherwise(F.aggregate(F.sequence(F.lit(1), F.floor(F.size(hashes) / _STEP).cast("int")), none, more))


def _neighbourhood(words: Column, spots: Column) -> Column:
    """The line's keys: what remains without the word at each place, or with a gap there, for the places
    that ``spots`` names."""
    n = F.size(words)
    left, right = F.transform(words, lambda w, i: F.xxhash64(w, i)), F.transform(words, lambda w, i: F.xxhash64(w, n - i))
    sums = F.transform(F.array(F.struct(left.alias("left"), right.alias("right"))), lambda x: F.struct(
        x["left"].alias("left"), _running(x["left"]).alias("lefts"), x["right"].alias("right"), _running(x["right"]).alias("rights"), _total(x["right"]).alias("all"),
    ))

    def first(hashes: Column, running: Column, count: Column) -> Column:
        step = F.floor(count / _STEP).cast("int")
        return F.get(running, step).bitwiseXOR(_total(F.slice(hashes, step * _STEP + 1, count - step * _STEP)))

    def key(x: Column, at: Column, taken: Column) -> Column:
        after = x["all"].bitwiseXOR(first(x["right"], x["rights"], at + taken))
        return F.xxhash64(at, n - taken, first(x["left"], x["lefts"], at), after)

    own = lambda x: F.transform(spots, lambda s: F.transform(F.sequence(s["low"], s["high"]), lambda i: key(x, i, F.when(s["gap"], 0).otherwise(1))))
    return F.array_distinct(F.flatten(F.flatten(F.transform(sums, own))))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists are equal but for one word inserted, deleted or replaced."""
    short = F.least(F.size(a), F.size(b))

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda u, v: ~u.eqNullSafe(v)), True)
        return F.when(differs == 0, short).otherwise(F.least(short, differs - 1))

    return F.greatest(F.size(a), F.size(b)) - common(a, b) - common(F.reverse(a), F.reverse(b)) <= 1


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line_no, first_doc_id, first_line_no`` for each line of ``docs`` (``doc_id, text``) that
    has an earlier equal or near line, which is named; "earlier" goes by ``doc_id`` and place.

    Lines are cut at ``\\n`` and counted from 0; case and runs of white space do not matter. Lines of
    fewer than ``min_words`` words (1 or more) are only reported for equal ones. Blank lines are never reported, nor are
    texts or ids that are null. Rows that share a ``doc_id`` share their lines' places, and a place
    is never reported for its own copy.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select("doc_id", "text")
    lines = _lines(docs).select(
        _place().alias("at"), F.xxhash64("words").alias("h"), F.hash("words").alias("h2"),
        *[half.alias(name) for name, half in zip(HALVES, _halves(F.col("words"), min_words))],
    )
    lines = cut_lineage(lines, spark, "dedup_lines")
    first = cut_lineage(lines.groupBy("h", "h2", *HALVES).agg(F.min("at").alias("first"), F.max("at").alias("last")), spark, "dedup_lines")
    copies = lines.join(first.where("first <> last").select("h", "h2", "first"), ["h", "h2"]).where("at <> first").select("at", "first")

    # lines that share a half with a different line
    halves = first.select("first", F.explode(F.array_compact(F.array(*HALVES))).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    likely = halves.join(shared, "half", "left_semi").select("first")
    likely = likely.distinct().select(F.floor(F.col("first") / _LINES).cast("long").alias("doc_id"), F.pmod("first", F.lit(_LINES).cast(PLACE)).cast("int").alias("line_no"))
    wanted = cut_lineage(likely.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")), spark, "dedup_wanted")
    # the list of lines has no size bound, so it is never broadcast
    texts = docs.join(wanted.hint("merge"), "doc_id").select(
        "doc_id", F.explode(F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line_no"), x.alias("line"))), lambda x: F.array_contains("wanted", x["line_no"]))).alias("x")
    ).select("doc_id", "x.line_no", _words(F.col("x.line")).alias("words"))
    near = cut_lineage(texts.select(_place().alias("at"), "words"), spark, "dedup_near")

    spots = near.select("at", F.explode(_quarters(F.col("words"))).alias("x")).select("at", "x.*")
    met = spots.groupBy("key").agg(F.min("at").alias("a"), F.max("at").alias("b")).where("a <> b").select("key")
    spots = spots.join(met, "key", "left_semi").groupBy("at").agg(F.collect_set(F.struct("low", "high", "gap")).alias("spots"))
    keys = near.join(spots, "at").select("at", F.explode(_neighbourhood(F.col("words"), F.col("spots"))).alias("key"))
    keys = cut_lineage(keys, spark, "dedup_keys")
    earliest = keys.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last").select("key", "first")
    pairs = keys.join(earliest, "key").where("first < at").groupBy("at").agg(F.min("first").alias("first"))
    a, b = near.select("at", F.col("words").alias("a")), near.select(F.col("at").alias("first"), F.col("words").alias("b"))
    changed = pairs.join(a, "at").join(b, "first").where(_one_word_apart(F.col("a"), F.col("b"))).select("at", "first")
    changed = cut_lineage(changed, spark, "dedup_changed")
    # a copy names its earliest form, a changed line the earliest line that it is near to
    found = copies.unionByName(changed).groupBy("at").agg(F.min("first").alias("first"))
    number = lambda c: F.floor(F.col(c) / _LINES).cast("long")
    place = lambda c: F.pmod(F.col(c), F.lit(_LINES).cast(PLACE)).cast("int")
    return found.select(number("at").alias("doc_id"), place("at").alias("line_no"), number("first").alias("first_doc_id"), place("first").alias("first_line_no"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without their :func:`repeated_lines`; a document that only had such lines goes."""
    spark = docs.sparkSession
    gone = cut_lineage(repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines")), spark, "dedup_gone")
    # the documents stay in one column, so that theirs can have any names
    joined = docs.select(F.struct("*").alias("doc")).join(gone.hint("merge"), F.col("doc.doc_id") == F.col("doc_id"), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(kept)
    joined = joined.withColumn("left", text).where(F.col("lines").isNull() | F.col("left").rlike(r"[^\s]"))
    return joined.select(*[F.col("left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
