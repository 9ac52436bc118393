"""Text operators against brute-force versions, other libraries and round trips."""

import base64
import json
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from paystream.llm import bpe, exact_dedup, near_dedup, neighbours, packing, pii, scoring, secrets
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LETTERS = [*"abc ABC  \n\t\x0b\x1c\x85\xa0 .,!?'s't'll 123²½ éßñ漢字かな한국عربي  ​😀𝒜ǅ", "the", "ing", "tion"]


def _random_texts(n, seed=1, pool=LETTERS, most=40):
    draw = random.Random(seed)
    return ["".join(draw.choices(pool, k=draw.randint(0, most))) for _ in range(n)]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_merge_replay_equals_tiktoken():
    codec = bpe.MergeCodec.from_file(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [*_random_texts(5000), "a" * 5000, "ab" * 3000]
    ids = codec.encode(texts)
    assert ids == [other.encode_ordinary(t) for t in texts]
    assert [codec.decode(x).decode() for x in ids] == texts


def test_vocabulary_encoder_equals_tokenizers():
    encoder = packing.VocabularyEncoder(_vocabulary("byte_bpe_50k.json"))
    other = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    other.encode_special_tokens = True
    texts = [*_random_texts(5000, 2), "a<|endoftext|>b"]
    assert [encoder.encode(t).tolist() for t in texts] == [other.encode(t, add_special_tokens=False).ids for t in texts]


def test_very_long_white_space_is_encoded_as_the_split_pattern_cuts_it():
    encoder = packing.VocabularyEncoder(_vocabulary("byte_bpe_50k.json"))
    for text in ("a" + " " * 70_000 + "b", "a" + "\n" * 70_000 + "7" + " " * 70_001, "\t " * 40_000 + "\u3000.", " " * 70_000 + "'s"):
        assert encoder.encode(text).tolist() == encoder._encoding.encode_ordinary(text)
    assert len(encoder.encode("a" + " " * 2_000_000 + "b")) == 2_000_001


@pytest.mark.parametrize("lengths, sequences", [([1000, 500, 500], 1), ([2000, 48, 1024, 1024], 2), ([1, 2047, 1500], 2)])
def test_few_pieces_fill_the_fewest_sequences(lengths, sequences):
    runs = packing.plan_runs(np.bincount(lengths, minlength=2048), 2048)
    assert sum(run.count for run in runs) == sequences


def test_packing_plan_holds_every_piece_and_wastes_little():
    lengths = np.random.default_rng(1).exponential(500, 30_000).astype(int) + 1  # many short documents, as in a corpus
    histogram = np.bincount(lengths[lengths < 2048], minlength=2048)
    runs = packing.plan_runs(histogram, 2048)
    packed = Counter()
    for run in runs:
        assert sum(run.lengths) <= 2048
        packed.update({n: 0 for n in run.lengths})
        for n in run.lengths:
            packed[n] += run.count
    assert packed == {n: c for n, c in enumerate(histogram.tolist()) if c}
    least = math.ceil((histogram * np.arange(2048)).sum() / 2048)
    assert sum(run.count for run in runs) <= 1.01 * least


def test_packed_sequences_hold_the_documents_tokens(spark):
    encoder = packing.VocabularyEncoder(_vocabulary("byte_bpe_50k.json"))
    texts = [" ".join(t for t in _random_texts(n % 60, n)) for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = packing.pack_documents(docs, encoder, most=128)
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(placed, docs, encoder).collect()}
    assert max(map(len, sequences.values())) <= 128
    back = {n: [] for n in range(len(texts))}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        back[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert back == {n: [*encoder.encode(t).tolist(), packing.END_ID] for n, t in enumerate(texts)}


def test_exact_copies_equal_a_plain_grouping(spark):
    texts = _random_texts(300, 3, ["a", "b", " ", "\t", "\n"], 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for n, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(n)
    want = {n: (min(g), len(g), n == min(g)) for g in groups.values() for n in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert got == want
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(min, groups.values()))


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(3, 120))]
        for _ in range(12):  # near copies around the threshold
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 9)}"
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {n: (len(s), root[n]) for n, s in enumerate(sets)}


def test_shared_tokens_asked_of_a_group_suit_each_size_in_it(spark):
    sizes = spark.range(5, 131).select(F.col("id").alias("n"))
    fitting = lambda low, high: F.explode(F.sequence(low.cast("long"), high.cast("long")))
    ranges = sizes.select("n", fitting(F.ceil(F.col("n") * 0.8), F.floor(F.col("n") * 1.25)).alias("least"))
    ranges = ranges.select("*", fitting(F.col("least"), F.floor(F.col("n") * 1.25)).alias("most"))
    each = ranges.select("*", fitting(F.col("least"), F.col("most")).alias("size"))
    asked = near_dedup._least_shared_in_range(F.col("n"), F.col("least"), F.col("most"))
    assert each.where(asked > near_dedup._least_shared(F.col("n"), F.col("size"))).count() == 0
    assert ranges.where("n = 90 and least = 94 and most = 100").select(asked).first()[0] == 5


def test_unigram_scores_are_exact_with_a_small_word_table(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 5)
    texts = _random_texts(200, 5, ["a ", "B ", "c ", "dd ", "e"], 12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", t.lower()), None] for t in texts]
    seen = Counter(w for n, words in enumerate(tokens) if n % 2 for w in words)
    total, distinct = sum(seen.values()), len(seen)
    for r in scoring.score_documents(docs, docs.where("doc_id % 2 = 1")).collect():
        words = tokens[r.doc_id]
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(want, abs=1e-9) and r.score < 0


@pytest.mark.parametrize("known", [False, True])
@pytest.mark.parametrize("bits_per_entry", [10, 1 << 14])
def test_pair_scores_do_not_depend_on_the_room_in_the_filter(spark, monkeypatch, bits_per_entry, known):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 6)
    monkeypatch.setattr(scoring, "MOST_BITS", 1 << 16)
    monkeypatch.setattr(scoring, "BITS_PER_ENTRY", bits_per_entry)
    draw = random.Random(8)
    texts = [" ".join(f"w{int(draw.expovariate(0.2))}" for _ in range(draw.randrange(12))) for _ in range(120)]
    tokens = [[None, *t.split(), None] for t in texts]
    words = Counter(w for n, t in enumerate(tokens) if n % 2 for w in t[1:])
    pairs = Counter(p for n, t in enumerate(tokens) if n % 2 for p in zip(t, t[1:]))
    space = sum(words.values()) + 0.5 * (len(words) + 1)

    def chance(before, word):
        n, alone = pairs[before, word], (words[word] + 0.5) / space
        return 0.3 * (n and 2 ** (n.bit_length() - 1)) / words[before] + 0.7 * alone if words[before] else alone

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    odd = F.col("doc_id") % 2 == 1
    for r in scoring.score_documents(docs, docs.where(odd), trained=odd if known else None).collect():
        want = sum(math.log10(chance(*p)) for p in zip(tokens[r.doc_id], tokens[r.doc_id][1:]))
        assert r.score == pytest.approx(want, abs=1e-9)
    for before in words:  # no word is followed by anything with a chance above 1 in all; "new" stands for all unseen words
        assert sum(chance(before, word) for word in [*words, "new"]) <= 1 + 1e-9


def test_neighbours_are_found(spark):
    vectors = np.random.default_rng(6).normal(size=(2000, 32)).astype(np.float32)
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argsort(-(units[::50] @ units.T), axis=1)[:, 1:6]
    want = {(50 * n, int(v)) for n, row in enumerate(near) for v in row}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_personal_data_patterns_equal_plain_expressions():
    for text in _random_texts(5000, 7, list("aB0195.@-_+ ()%é@..1")):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found += [("ip", *m.span())] * all(int(x) <= 255 for x in m[0].split("."))
        assert [s for s in pii.pattern_spans(text) if s[0] in ("email", "ip")] == found


def test_time_for_addresses_without_a_name_grows_with_the_text():
    text = " @ab.cd" * 700_000  # 5 MB; searching back to the start each time would take minutes
    started = time.process_time()
    assert [s for s in pii.pattern_spans(text + " x@ab.cd") if s[0] == "email"] == [("email", len(text) + 1, len(text) + 8)]
    assert time.process_time() - started < 20


def _der(tag, body):
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


# The keys and tokens below are made up for the test.
def test_secrets_are_confirmed_by_structure():
    numbers = b"".join(_der(2, bytes([n]) * 40) for n in range(1, 10))
    key = base64.b64encode(_der(0x30, numbers)).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"size": "HS256"}).encode()).decode().rstrip("=")
    wrapped = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    assert [s[0] for s in secrets.secrets_in(f"see {key} end")] == ["private_key"]
    found = secrets.secrets_in(f"see\n{wrapped}\n-----END")
    assert [s[0] for s in found] == ["private_key"] and found[0][1] == 4
    assert secrets.secrets_in(f"see {key[:200]} end") == []
    for gap in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"):
        inside = wrapped.replace("\n", gap)
        text = f"-----BEGIN PRIVATE KEY-----{gap}{inside}{gap}-----END PRIVATE KEY-----{gap}"
        assert [(k, text[a:b].rstrip("=")) for k, a, b in secrets.secrets_in(text)] == [("private_key", inside.rstrip("="))]
    assert [s[0] for s in secrets.secrets_in(f"token\\n{header}.e30.abc")] == ["signed_token"]
    assert [s[0] for s in secrets.secrets_in(f"{header}.e30.abc")] == ["signed_token"]
    assert secrets.secrets_in(f"{other}.e30.abc") == []
    nested = base64.urlsafe_b64encode(b'{"a":' + b"[" * 200_000).decode().rstrip("=")
    assert secrets.secrets_in(f"{nested}.e30.abc") == []
    assert secrets.secrets_in("secret: token: abcdefgh12") == []
    assert secrets.secrets_in('API_KEY = "abcdefgh"') == [("assign", 0, 19)]
