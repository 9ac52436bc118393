"""Token counts against the tokenizer library, for whole texts and for every prefix."""

import os
import random

import pytest
from paystream.llm.token_counts import PrefixCounter, count_tokens, longest_prefix, prefix_counts
from pyspark.sql import functions as F

POOL = [*"abc ABC  \n\t\x0b\x1c\x85\xa0 .,!?'s't'll 123²½ éßñ漢字かな한국عربي  ​😀𝒜ǅİΣς", "the", "ing", "tion", "'re", "'ve"]
SPECIAL = ["<|endoftext|>", "<|startoftext|>", "<|", "e\u0301", "\u1112\u1161\u11ab", "\u0327", "\u212b", "\ufb01"]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _texts(n, seed, pool, most=40):
    draw = random.Random(seed)
    return ["".join(draw.choices(pool, k=draw.randint(0, most))) for _ in range(n)]


def _by_library(counter, text):
    return len(counter._library.encode(text, add_special_tokens=False).ids)


def test_totals_equal_the_library(counter):
    texts = [*_texts(5000, 1, POOL + SPECIAL), "ab" * 5000, "word " * 5000]
    assert counter.totals([t.encode() for t in texts]) == [_by_library(counter, t) for t in texts]


def test_every_prefix_equals_the_library(counter):
    for text in _texts(300, 2, POOL):
        assert counter.text_prefixes(text).tolist() == [_by_library(counter, text[:n]) for n in range(len(text) + 1)], ascii(text)


def test_prefixes_do_not_cut_letters_or_special_tokens(counter):
    assert counter.text_prefixes("a<|endoftext|>b").tolist() == [0, 1, *[2] * 13, 3]
    for text in _texts(300, 3, [*"ab '!", *SPECIAL]):
        counts = counter.text_prefixes(text)
        assert counts[-1] == _by_library(counter, text)
        for n in range(len(text)):
            if text[n] in "ab " and "<|" not in text[max(0, n - 14) : n]:
                assert counts[n] == _by_library(counter, text[:n]), ascii(text[:n])


def test_tables_and_budgets(spark, counter):
    texts = [None, "", " \n", "the cat sat on the antidisestablishmentarianism mat", "é" * 3000, "x y " * 2000]
    rows = [(n % 5, t, "clash") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, counts string")
    got = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, counter).collect())
    sizes = [(len((t or "").encode()), _by_library(counter, t or "")) for t in texts]
    assert got == sorted((size, n, n > 2048) for size, n in sizes)
    counted = prefix_counts(docs.where("doc_id = 3"), counter)
    for budget in range(14):
        kept = texts[3][: counted.select(longest_prefix("counts", budget)).first()[0]]
        fitting = [texts[3][:n] for n in range(len(texts[3]) + 1) if _by_library(counter, texts[3][:n]) <= budget]
        assert kept == fitting[-1]
    assert count_tokens(docs.limit(0), counter).count() == prefix_counts(docs.limit(0), counter).count() == 0
    assert prefix_counts(docs, counter).where(F.size("counts") == 1).count() == 2
