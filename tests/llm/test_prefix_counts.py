"""Token counts of prefixes against the tokenizer itself; the texts are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkharvest.llm import prefix_counts

TEXTS = [
    None, "", " ", "it's they're I'll x'lly ''s ?'s 'r 've", "Hello WORLD internationalization of 123 things!!! ... a b",
    "été İstanbul ΣΑΣ 한국어 한글 ไทยภาษาไทย 漢字テスト 👩‍👩‍👧", "a<|endoftext|>b <|startoftext|><|endoftext|>c<|endo",
    " ́x \n\n", "\x1cq\x85z  ", "ǅ ﬁ ½ ² ①", "x" * 300, "ab" * 40 + " end",
]


@pytest.fixture(scope="module")
def tokenizer():
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    return path, lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix(tokenizer):
    path, size = tokenizer
    counter, rng = prefix_counts.PrefixCounter(path), random.Random(1)
    letters = "aetioéß'’ \n.,!?0129<|>endtx̣́각漢한İSTΣ \x1f"
    for text in TEXTS + ["".join(rng.choice(letters) for _ in range(60)) for _ in range(200)]:
        text = text or ""
        assert counter.count(text).tolist() == [size(text[: k + 1]) for k in range(len(text))]


def test_budgets(spark, tokenizer):
    path, size = tokenizer
    texts = [*TEXTS, "word " * 50_000]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(3, TEXTS[3], "repeated", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts string, n_bytes long")
    counts = F.col("counts")
    got = prefix_counts.prefix_counts(docs, path).select(
        "doc_id", "n_bytes", prefix_counts.tokens_in(counts).alias("all"), prefix_counts.tokens_in(counts, F.lit(5)).alias("five"), prefix_counts.chars_within(counts, 9).alias("fit")
    ).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[row["doc_id"]] or ""
        fit = max(k for k in range(min(len(text), 2_000) + 1) if size(text[:k]) <= 9)
        assert tuple(row)[1:] == (len(text.encode()), size(text), size(text[:5]), fit)
    assert prefix_counts.prefix_counts(docs.limit(0), path).isEmpty()


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        prefix_counts.PrefixCounter(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
