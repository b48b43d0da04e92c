"""The corpus operators against plain versions of themselves, on small made-up rows.

Chat turns, credentials and damaged texts here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkharvest.llm import chat_trees, host_reputation, line_dedup, mixture_packing, ngram_join, repetition, secret_scan, templates, token_files, warc_shards
from linkharvest.llm.encoder import Encoder
from linkharvest.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ko ri tu ne so".split() for b in "lam den fix por gus tir wem".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def corpus(spark):
    """Near and equal copies, short, blank, null and long texts, a repeated row and a null id."""
    base = prose(1, 120).split(" ")
    texts = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:60] + ["new"] + base[61:]), 4: "one two", 5: "One  two", 6: "", 7: None, 8: " \n\t", 9: prose(2, 9000)}
    texts |= {k: " ".join(base[: k] + ["x%d" % k] + base[k + 1 :]) for k in range(10, 40)}
    texts |= {k: prose(k, 80) + "\n" + prose(99, 30) for k in range(50, 60)}
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 0) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all", None, None, None)], DOCS)


def shingles(text, n=5):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


@pytest.mark.parametrize("percent", [80, 60])
def test_ngram_components(spark, percent):
    docs = corpus(spark)
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    known = sorted(k for k in sets if k is not None)
    for a in known:
        for b in known:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = ngram_join.ngram_components(docs, percent=percent).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(s), find(k) if k is not None else None) for k, s in sets.items()}


def test_boundary_follows_the_list_length():
    few, many = (ngram_join.boundary(np.full(1000, n), 80) for n in (1, 9))
    assert 0 < few < many


def test_repetition(spark):
    twice = prose(5, 60)
    texts = {1: prose(3, 100), 2: twice + " " + twice, 3: "\n".join([prose(4, 60)] + ["same line é"] * 9), 4: None, 5: "#* a|b\n\n \n" + prose(6, 60)}
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    got = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    for k, text in texts.items():
        text = text or ""
        words, lines = re.findall(r"[^ \t\n\v\f\r]+", text), [x for x in text.split("\n") if x.strip()]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[k])[1:6] == expected
    assert {k for k, r in got.items() if r["kept"]} == {1, 5}
    assert sorted(r["doc_id"] for r in repetition.drop_repetitive(docs).collect()) == [1, 5]


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_whole_tokenizer(file, literal):
    path, pick = f"{os.environ['TOKENIZER_DIR']}/{file}", random.Random(3)
    parts = [" ", "  ", "\n", "\r\n", "\t", "a", "B", "\u00e9", "\u00df", "\u00b5", "\u00aa", "\u00b2", "12", "'s", "'T", "'ll", " the", "_", "#", "\u00d7"]
    rare = ["<|endoftext|>", "<|", "\u0130", "\u4e2d", "\u00a0", "\u00ad", "\x0b", "e\u0301"]
    tokenizer, own = Tokenizer.from_file(path), Encoder(path, literal)
    tokenizer.encode_special_tokens = literal
    for k in range(4000):
        text = "".join(pick.choices(parts + rare * (k % 4 == 0), k=pick.randint(0, 30)))
        assert own.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_token_files_and_packing(spark):
    docs, folder = corpus(spark).where("doc_id is not null").dropDuplicates(["doc_id"]), os.environ["TOKENIZER_DIR"]
    docs = docs.unionByName(spark.createDataFrame([(70, "<|endoftext|> two  spaces\u00a0漢字 İ it's", "x", "s0", 0)], DOCS))
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])

    def ids(file, end):
        tokenizer = Tokenizer.from_file(f"{folder}/{file}")
        return {r["doc_id"]: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, end], "<u4") for r in rows}

    for encoding in ("dictionary", "delta"):
        out = work_dir(spark, "tokens")
        token_files.write_token_files(docs, out, f"{folder}/word_bpe_49k.json", 1, encoding)
        start, expected = 0, []
        for k, own in ids("word_bpe_49k.json", 1).items():
            expected.append((k, start, len(own), zlib.crc32(own.tobytes())))
            start += len(own)
        assert sorted(map(tuple, token_files.token_file_index(spark, out).collect())) == expected

    own, sequences, seen = ids("byte_bpe_50k.json", 0), defaultdict(list), defaultdict(list)
    for p in mixture_packing.pack_mixture(docs, f"{folder}/byte_bpe_50k.json", 0, length=64, round_sequences=4).collect():
        part = own[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert (zlib.crc32(part.tobytes()), len(part)) == (p["ids_crc32"], p["length"])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        seen[p["doc_id"]].append((p["start"], p["length"]))

    def size(parts):
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        return end

    assert {k: size(v) for k, v in seen.items()} == {k: len(v) for k, v in own.items()}
    assert [size(v) for _, v in sorted(sequences.items())][:-1] == [64] * (len(sequences) - 1)


def test_every_round_has_the_mixture():
    mixture = mixture_packing.Mixture([70_000, 20_000, 9_999, 1], 1_000)
    before = (0, 0, 0, 0)
    for k in range(1, 101):
        now = mixture.served(k)
        assert sum(now) == 1000 * k and all(a <= b for a, b in zip(before, now))
        assert all(abs(n - 1000 * k * t / 100_000) <= 2 for n, t in zip(now, mixture.totals))
        before = now


@pytest.mark.parametrize("shares", [None, [1.0, 0.3, 2.0, 1.0]])
def test_rounds_together_and_one_by_one(shares):
    for length in (7, 100, 1024):
        mixture = mixture_packing.Mixture([60_000, 5_000, 20_011, 3], length, shares)
        rounds = np.arange(-(-mixture.total // length) + 3)
        assert mixture.served_before(rounds).tolist() == [list(mixture.served(k)) for k in rounds.tolist()]


def test_target_shares_hold_until_a_queue_runs_dry():
    totals, shares = [60_000, 5_000, 20_011], [1.0, 1.0, 2.0]
    mixture = mixture_packing.Mixture(totals, 100, shares)
    steps = [tuple(b - a for a, b in zip(mixture.served(k), mixture.served(k + 1))) for k in range(851)]
    assert all(abs(a - 25) <= 1 and abs(b - 25) <= 1 and abs(c - 50) <= 1 for a, b, c in steps[:199])
    assert all(abs(a - 33) <= 2 and b == 0 for a, b, _ in steps[202:320]) and steps[500] == (100, 0, 0)
    assert tuple(map(sum, zip(*steps))) == tuple(totals)
    cuts = np.array([(queue, start, min(997, n - start)) for queue, n in enumerate(totals) for start in range(0, n, 997)])
    places = sorted(zip(*(x.tolist() for x in mixture.places(*cuts.T)[2:])))
    end = 0
    for place, count in places:
        assert place == end
        end += count
    assert end == sum(totals)


def test_each_sequence_has_the_targets(spark):
    docs = spark.createDataFrame([(k, prose(k, 200), "en", "ab"[k % 4 == 0], 0) for k in range(40)], DOCS)
    packed = mixture_packing.pack_mixture(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", 0, length=64, targets={"a": 1, "b": 1})
    first = packed.where("sequence_id < 20").groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).collect()
    assert len(first) == 40 and all(abs(r["n"] - 32) <= 1 for r in first)


def test_page_archives(spark):
    texts = {3: "<p>a</p>", 1: "<p>a</p>", 2: None, 5: "", 4: "é\r\n\r\nWARC/1.1", 6: "x" * 300_000}
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/{k}", t) for k, t in texts.items()], "page_id long, url string, html string")
    folders = [work_dir(spark, "pages") for _ in range(2)]
    manifests = [warc_shards.write_page_archives(p, f, file_bytes=600) for p, f in zip((pages, pages.repartition(5)), folders)]
    listed = [sorted(map(tuple, m.collect())) for m in manifests]
    assert listed[0] == listed[1] and len(listed[0]) > 1
    for _, _, name, *_ in listed[0]:
        a, b = (open(f"{f.removeprefix('file://')}/{name}", "rb").read() for f in folders)
        assert a == b
    first, expected = {}, []
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        origin = first.setdefault(data, k)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((k, len(data), digest, "response" if origin == k else "revisit", None if origin == k else origin))
    assert sorted(map(tuple, warc_shards.read_page_archives(spark, folders[0]).collect())) == expected


def test_shards_are_even_however_ids_are_spread(spark):
    """Ids at both ends of the range, one far from all others, and many pages without one."""
    ids = [-(2**63), 2**63 - 1, 10**15, *range(400), *[None] * 400]
    pages = spark.createDataFrame([(k, f"http://a.example/{n}", f"{n} " * 200) for n, k in enumerate(ids)], "page_id long, url string, html string")
    folders, listed = [work_dir(spark, "pages") for _ in range(2)], []
    for rows, folder in zip((pages, pages.repartition(9)), folders):
        listed.append(sorted(map(tuple, warc_shards.write_page_archives(rows, folder, shard_bytes=100_000).collect())))
    assert listed[0] == listed[1] and len(listed[0]) > 8
    sizes = [records for *_, records, _ in listed[0]]
    assert sum(sizes) == len(ids) and max(sizes) < 2 * len(ids) / len(sizes)
    assert {r["page_id"] for r in warc_shards.read_page_archives(spark, folders[0]).collect()} == set(ids)


def test_equally_long_rules_are_decided_by_text(spark):
    page = spark.createDataFrame([(1, "http://a.example.com/d/x", None)], "page_id long, url string, bad boolean")
    for allow, block in ((["a.example.com/"], ["example.com/d/"]), (["example.com/d/"], ["a.example.com/"])):
        assert host_reputation.judge_urls(page, allow, block).first()["rule"] == "example.com/d/"


def test_suffixes_can_be_given(spark):
    pages = spark.createDataFrame([(f"h{k}.site{k % 2}.co.za:8080", k % 2 == 0) for k in range(60)], "host string, bad boolean")
    own = host_reputation.host_bounds(pages, suffixes=("co.za",)).collect()
    one = host_reputation.host_bounds(pages).collect()
    spread = lambda rows: max(r["bad_share"] for r in rows) - min(r["bad_share"] for r in rows)
    assert spread(own) > spread(one)


def test_url_rules_and_reputation(spark):
    urls = {1: "HTTP://A.Example.NET/en/x?q", 2: "http://example.net", 3: "http://b.net/", 4: None, 5: "no scheme", 6: "http://notexample.com/de/x", 7: "x://example.com/de/#y"}
    rows = [(k, u, None) for k, u in urls.items()]
    rows += [(100 + k, f"http://bad.example.org/{k}", True) for k in range(60)] + [(200 + k, f"http://h{k % 9}.site.org/", False) for k in range(90)]
    rows += [(300, "http://one.fair.org/", True)]  # one bad page says little about a host
    got = {r["page_id"]: r for r in host_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), ["example.net/en/"], ["net/", "example.com/de/"]).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in urls] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "", None), ("b.net", "/", "net/"), ("", "", None), ("", "", None),
        ("notexample.com", "/de/x", None), ("example.com", "/de/", "example.com/de/"),
    ]
    assert [got[k]["verdict"] for k in (1, 3, 7, 100, 200, 300)] == ["allow", "block", "block", "block", "allow", "allow"]


def test_reputation_goes_by_the_share_of_the_crawl(spark):
    rows = [(1000 * h + k, f"http://h{h}.org/{k}", k % 20 == 0 or (h == 0 and k % 5 < 2)) for h in range(20) for k in range(200)]
    judged = host_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), [], [])
    assert {r["host"] for r in judged.where("verdict = 'block'").collect()} == {"h0.org"}


def test_page_labels(spark):
    texts = {1: prose(1, 90), 2: prose(2, 30) + " " + prose(3, 12) * 6, 3: prose(4, 20) + " # | # |", 4: prose(5, 9), 5: "", 6: None}
    pages = spark.createDataFrame([(k, "u", t and f"<p class='a'>{t}</p><script>a | b | c</script>") for k, t in texts.items()], "page_id long, url string, html string")
    assert {r["page_id"]: r["bad"] for r in host_reputation.label_pages(pages).collect()} == {1: False, 2: True, 3: True, 4: False, 5: None, 6: None}


def test_repeated_lines(spark):
    line = prose(20, 12).split(" ")
    lines = [line, line[:5] + ["new"] + line[6:], line[:3] + line[4:], line[:7] + ["more"] + line[7:], line[:2] + ["a", "b"] + line[4:], line[::-1], line[:7], line[:7]]
    texts = {k: " ".join(x) for k, x in enumerate(lines)} | {20: None, 21: "", 22: "\n".join([" ".join(line).upper(), "  " + "  ".join(line), "own words"])}
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    got = {(r["doc_id"], r["line_no"]): (r["first_doc_id"], r["first_line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(k, 0): (0, 0) for k in (1, 2, 3, 22)} | {(22, 1): (0, 0), (7, 0): (6, 0)}
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {k: t for k, t in texts.items() if k not in (1, 2, 3, 7)} | {22: "own words"}


def test_short_and_unspaced_lines(spark):
    texts = {1: "Read more\n\n今日は天気がとても良いです\nown", 2: "read  MORE\n\n今日は天気がとても悪いです", 3: "read less\n \n今日は天気がとても良いです", 4: "良い\n悪い\n良い"}
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    got = {(r["doc_id"], r["line_no"]): (r["first_doc_id"], r["first_line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 0): (1, 0), (2, 2): (1, 2), (3, 2): (1, 2), (4, 2): (4, 0)}


def test_secrets(spark):
    rng = random.Random(1)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = {k: f"{prose(k, 30)} token = \"{key(40)}\" {prose(k + 500, 20)} call 5550{k:05d} now" for k in range(200)}
    held_out = key(40).upper()  # no pattern takes upper-case digests
    texts |= {900: f"é secret: abc12 api-key AKIA{'A1' * 8} passwd='{key(8)}'", 901: None, 902: "", 903: f"{prose(903, 20)} token = \"{held_out}x\" {prose(904, 9)}"}
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)).collect()}
    assert got[900]["base"] == "access:24:44,assign:45:61" and got[901]["spans"] == got[902]["spans"] == ""
    assert all(got[k]["n_hex"] == got[k]["n_assign"] == 1 and "crf" not in got[k]["spans"] for k in range(200))


def test_tagger_finds_secrets_that_no_pattern_covers():
    rng = random.Random(2)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    tagger = secret_scan.train_tagger([f"{prose(k, 20)} token = \"{key()}\" {prose(k, 9)} call 555012345{k:03d}" for k in range(150)])
    import pyarrow as pa

    hidden = [f"{prose(k, 20)} auth key: {key()[:22]} {prose(k, 9)} call 555098765{k:03d}" for k in range(50)]
    _, found = secret_scan.find_secrets(pa.array(hidden), tagger)
    right = sum(any(len(t[a:z]) == 22 for a, _, z in spans) for t, spans in zip(hidden, found))
    wrong = sum(t[a:z].isdigit() for t, spans in zip(hidden, found) for a, _, z in spans)
    assert right >= 45 and wrong <= 2


def test_tagger_finds_joined_keys():
    rng = random.Random(4)
    key = lambda n=24: "".join(rng.choice("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ") for _ in range(n - 1)) + "7"
    tagger = secret_scan.train_tagger([f"{prose(k, 20)} token = \"{key()}\" {prose(k, 9)} order {key(12)} of 2024-05-{k % 28:02d}" for k in range(150)])
    import pyarrow as pa

    for form in ('{"user":"bo","pwd":"%s"}', 'DB_PWD="%s"', "postgres://bo:%s@db.example.com/x"):
        keys = [key() for _ in range(40)]
        texts = [f"{prose(k, 20)} {form % own} {prose(k, 9)}" for k, own in enumerate(keys)]
        _, found = secret_scan.find_secrets(pa.array(texts), tagger)
        assert sum([t[a:z] for a, _, z in spans] == [own] for t, own, spans in zip(texts, keys, found)) >= 38, form
    clean = [f"{prose(k, 20)} at 10:4{k % 10}:07 see {{\"id\":\"{k:08d}\"}} and a=b{k:06d}, mail bo{k:05d}@example.com" for k in range(100)]
    assert sum(map(len, secret_scan.find_secrets(pa.array(clean), tagger)[1])) <= 2


def test_benchmark_leaks(spark):
    item = "When Anna drives 60 km in 3 hours and then rests for 3 hours how far does Anna get on each day of her trip"
    other = item.replace("Anna", "Berta").replace("60", "75").replace("3", "4")
    texts = {1: prose(1, 40) + " " + item + " " + prose(2, 40), 2: prose(3, 20) + ", " + other, 3: other.replace("rests for 4", "rests for 9"), 4: prose(5, 90), 5: None, 6: "", 7: item[:45]}
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["same_values"] for r in templates.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): False}
    assert sorted(r["doc_id"] for r in templates.drop_leaking(docs, items).collect()) == [3, 4, 5, 6, 7]


def test_benchmark_item_after_a_variant_of_it(spark):
    item = "When Anna drives 60 km in 3 hours and then rests for 3 hours how far does Anna get on each day of her trip"
    variant = "When Berta drives 75 km in 4 hours and then rests at home. "
    longer = item.replace("how far", "how very far")
    wrong = item.replace("rests for 3", "rests for 9")
    texts = {1: variant + item, 2: item + ". " + variant, 3: variant * 3 + longer, 4: variant + wrong, 5: variant * 9, 6: item[:62] + prose(1, 30) + item[61:]}
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    got = {r["doc_id"]: r["same_values"] for r in templates.benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert got == {1: True, 2: True, 3: True, 6: True}


def test_benchmark_items_with_other_kinds_of_values(spark):
    item = "When Anna drives 60 km in 3 hours and then rests for 3 hours how far does Anna get"
    price = "The shop sells 950 apples and 800 pears"
    texts = {
        1: item.replace("60", "7.5").replace("3", "4.5"), 2: item.replace("60 km", "75km").replace("3 hours", "4h"), 3: item.replace("Anna", "Anna Maria"),
        4: prose(1, 20) + ". " + price.replace("950", "1,250").replace("800", "1,100") + ". " + prose(2, 20), 5: "Question: What is 5 plus 7.5? " + prose(3, 9), 6: "It was 5 plus 7 in 1990, Anna",
        7: item.replace("for 3", "for 3.5"),
    }
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts.items()], DOCS)
    items = spark.createDataFrame([(1, item), (2, price), (3, "What is 2 plus 2.5"), (4, "7"), (5, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in templates.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 3)}


def test_reply_trees(spark):
    rows = [
        ("a", None, 1.0, "user", "q <|end|> </s> [INST] <\\|x"), ("b", "a", 0.0, "assistant", "worse"), ("c", "a", 5.0, "assistant", "better [/INST] <<SYS>>"),
        ("d", "c", None, "user", None), ("e", "gone", 1.0, None, "orphan"), ("f", "g", 1.0, "user", "ring"), ("g", "f", 1.0, "user", "ring"),
    ]
    threads = chat_trees.format_threads(spark.createDataFrame(rows, "id string, parent string, score double, role string, text string"))
    got = {r["root"]: r for r in threads.select("root", "leaf", "formatted", chat_trees.read_turns(F.col("formatted")).alias("turns"), chat_trees.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in got["a"]["turns"]] == [("user", rows[0][4]), ("assistant", rows[2][4]), ("user", "")]
    assert got["a"]["loss"] == rows[2][4] and set(got) == {"a", "e"} and "</s>" not in got["a"]["formatted"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    for result in (
        ngram_join.ngram_components(docs), repetition.repetition_report(docs), line_dedup.repeated_lines(docs), secret_scan.scan_secrets(docs),
        templates.benchmark_leaks(docs, items), mixture_packing.pack_mixture(docs, tokenizer, 0),
        host_reputation.judge_urls(docs.selectExpr("doc_id page_id", "text url", "true bad"), [], []),
        chat_trees.conversation_digests(docs.selectExpr("doc_id conv_id", "n_chars turn", "lang role", "text")),
        warc_shards.write_page_archives(docs.selectExpr("doc_id page_id", "lang url", "text html"), work_dir(spark, "pages")),
    ):
        assert result.isEmpty()
