"""Token counts of texts and of all their prefixes, by dynamic programming.

The vocabulary is byte-level BPE whose tokens at the end of a word carry a mark.  The ids
that a word is merged into have a useful property: a row of tokens is what merging gives
exactly if merging gives back every two neighbours in it.  So the encoding of a prefix ends in
the one token that fits the encoding of what comes before it, and one pass over a word finds
the number of tokens of each of its prefixes from those of shorter ones.

Words repeat, so their counts are kept, and a text is counted by adding up its words.  The
counts of a text's prefixes answer how much of it fits a budget, for any number of budgets,
without encoding it again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystream.llm.common import read_table, slices, text_bytes

#: Tokens above which a document is reported as too long.
LIMIT = 2048
#: Bytes of words and of runs without white space whose counts a task keeps at a time.
KEPT_BYTES = 16 << 20
#: All white space; the vocabulary reads any amount of it as a gap between words.
_SPACE = r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


class _Kept(dict):
    """Values by text, computed when first asked for; all are forgotten when they take too much room."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute, self.held = compute, 0

    def __missing__(self, name):
        value = self.compute(name)
        if self.held > KEPT_BYTES:
            self.clear()
            self.held = 0
        self.held += len(name)
        self[name] = value
        return value


class PrefixCounter:
    """Counts tokens as the ``tokenizers`` library gives them for a ``tokenizer.json`` with word-end marks.

    No special tokens are added; their names inside a text are read as these tokens, which is
    the library's default.
    """

    def __init__(self, content: str) -> None:
        self.content = content
        self._before: tuple[str, list[str], list[int]] = ("", [""], [0])

    @classmethod
    def from_file(cls, path: str) -> PrefixCounter:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return PrefixCounter, (self.content,)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.content)

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.content)["model"]

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self._model["merges"])
        return {(a, b): n for n, (a, b) in enumerate(pairs)}

    @cached_property
    def _special(self) -> re.Pattern:
        names = [t["content"] for t in json.loads(self.content)["added_tokens"]]
        return re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True))) or r"(?!)")

    @cached_property
    def _endings(self) -> frozenset[str]:
        """All ends of tokens: no token lies over a part of a word that is not among them."""
        tokens = {t.removesuffix(self._model["end_of_word_suffix"]) for t in self._model["vocab"]}
        return frozenset(t[n:] for t in tokens for n in range(len(t)))

    def merge(self, letters: list[str]) -> list[str]:
        """Apply the merges to a short row of tokens, the earliest rule first."""
        letters = list(letters)
        while len(letters) > 1:
            ranked = [(self._ranks.get(pair, len(self._ranks)), n) for n, pair in enumerate(zip(letters, letters[1:]))]
            rank, n = min(ranked)
            if rank == len(self._ranks):
                break
            letters[n : n + 2] = [letters[n] + letters[n + 1]]
        return letters

    def _together(self, pair: tuple[str, str, str]) -> bool:
        """Whether merging gives back a token after another one (or none); the last part is the mark of a word's end, if any."""
        before, token, mark = pair
        return self.merge([*before, *token[:-1], token[-1] + mark]) == [t for t in (before, token + mark) if t]

    @cached_property
    def _fits(self) -> dict[tuple[str, str, str], bool]:
        return _Kept(self._together)

    def _start(self, word: str, end: int, last: list[str], mark: str) -> int:
        """Where the token begins that ends the encoding of the first ``end`` letters, given the last tokens of shorter prefixes."""
        vocab, endings, fits = self._model["vocab"], self._endings, self._fits
        start = end - 1
        while start and word[start - 1 : end] in endings:
            start -= 1
        while True:
            token = word[start:end]
            if token + mark in vocab and fits[last[start], token, mark]:
                return start
            start += 1

    def _inside(self, word: str) -> tuple[list[str], list[int]]:
        """Last token and number of tokens of each prefix of a word that goes on.

        What the word shares with the one asked for before is not computed again.
        """
        before, last, counts = self._before
        shared = min(len(before), len(word)) - 1
        while shared > 0 and before[:shared] != word[:shared]:
            shared -= 1
        del last[max(shared, 0) + 1 :], counts[max(shared, 0) + 1 :]
        self._before = word, last, counts
        for end in range(len(last), len(word)):
            start = self._start(word, end, last, "")
            last.append(word[start:end])
            counts.append(counts[start] + 1)
        return last, counts

    def word_total(self, word: str) -> int:
        """The number of tokens of a word."""
        last, counts = self._inside(word)
        return counts[self._start(word, len(word), last, self._model["end_of_word_suffix"])] + 1

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, ... letters of a word, each taken as a whole word."""
        last, counts = self._inside(word)
        mark = self._model["end_of_word_suffix"]
        return [0] + [counts[self._start(word, end, last, mark)] + 1 for end in range(1, len(word) + 1)]

    @cached_property
    def _words(self) -> dict[str, int]:
        return _Kept(self.word_total)

    def _plain_words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self._library.pre_tokenizer.pre_tokenize_str(text)

    @cached_property
    def _letters_are_a_word(self) -> bool:
        """Whether Latin letters alone are one word in lower case, so that the library need not be asked."""
        return [w for w, _ in self._plain_words(self._library.normalizer.normalize_str(ascii_letters))] == [ascii_letters.lower()]

    def _run_total(self, run: bytes) -> int:
        if run.isalpha() and self._letters_are_a_word:
            return self._words[run.lower().decode()]
        text = run.decode()
        parts = self._special.split(text) if "<" in text else [text]
        words = (word for part in parts for word, _ in self._plain_words(self._library.normalizer.normalize_str(part)))
        return len(parts) - 1 + sum(self._words[word] for word in words)

    @cached_property
    def _totals(self) -> dict[bytes, int]:
        return _Kept(self._run_total)

    def totals(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text in UTF-8.

        White space always separates words, so the runs between are counted apart, new ones
        in alphabetical order, where neighbours share most.
        """
        runs = [text.split() for text in texts]
        known = self._totals
        for run in sorted(set().union(*runs).difference(known), key=bytes.lower):
            known[run]
        return [sum(map(known.__getitem__, row)) for row in runs]

    def _part_prefixes(self, part: str) -> list[int]:
        """Tokens of the prefixes of a text without white space and special tokens."""
        letters = list(part)
        if not unicodedata.is_normalized("NFC", part):
            letters = _letters_with_marks(part)
        normal = [self._library.normalizer.normalize_str(letter) for letter in letters] if not part.isascii() else [x.lower() for x in letters]
        ends = np.cumsum([0, *map(len, normal)])
        joined = "".join(normal)
        counts, total = np.zeros(len(joined) + 1, dtype=np.int32), 0
        for word, (start, end) in self._plain_words(joined):
            found = self.word_prefixes(word)
            places = accumulate((len(c.encode()) for c in joined[start:end]), initial=0)
            counts[start : end + 1] = [total + found[n] for n in places]
            if word[0] == "'" and end - start == 3:  # "'re" is one word, but "'r" is two
                counts[start + 2] = total + sum(self._words[w] for w, _ in self._plain_words(joined[start : start + 2]))
            total = int(counts[end])
        out = [0]
        for letter, end in zip(letters, ends[1:], strict=True):
            out += [int(counts[end])] * len(letter)
        return out

    def text_prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of the first 0, 1, ... code points of a text.

        A place inside a special token's name, or between a letter and its combining marks,
        has the count of the whole name or letter, since no text should be cut there.
        """
        counts, at = np.zeros(len(text) + 1, dtype=np.int32), 0
        for piece in re.finditer(f"{_SPACE}+|(?P<special>{self._special.pattern})|(?:(?!{self._special.pattern}){_SPACE.replace('[', '[^')})+", text):
            start, end = piece.span()
            if piece["special"]:
                counts[start + 1 : end + 1] = at + 1
            elif re.match(_SPACE, piece[0]):
                counts[start + 1 : end + 1] = at
            else:
                counts[start + 1 : end + 1] = np.add(self._part_prefixes(piece[0])[1:], at)
            at = counts[end]
        return counts


def _letters_with_marks(text: str) -> list[str]:
    """The text cut into parts that can be normalised each on their own."""
    letters: list[str] = []
    composed = lambda t: unicodedata.normalize("NFC", t)
    for c in text:
        if letters and (unicodedata.combining(c) or composed(letters[-1] + c) != composed(letters[-1]) + composed(c)):
            letters[-1] += c
        else:
            letters.append(c)
    return letters


def count_tokens(docs: DataFrame, counter: PrefixCounter, key: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """(key, ``n_bytes``, ``n_tokens``, ``over_limit``) of every whole text.

    A null text counts as empty and has no tokens.  Rows with repeated keys are each answered,
    other columns are not read, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            texts = text_bytes(batch.column("text"))
            found = [pa.array(x, pa.int64()) for x in (list(map(len, texts)), shared.value.totals(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found], names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return found.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def prefix_counts(docs: DataFrame, counter: PrefixCounter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``counts``) for every row: the tokens of the text's first 0, 1, ... code points.

    Stored once, the counts answer any question about budgets, see :func:`longest_prefix`.
    Null texts, repeated keys and empty tables are treated as in :func:`count_tokens`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = [shared.value.text_prefixes(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.list_(pa.int32()))], names=["key", "counts"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, counts array<int>").withColumnRenamed("key", key)


def longest_prefix(counts: str, budget: int | Column) -> Column:
    """Code points of the longest prefix that has at most ``budget`` tokens, from the column of :func:`prefix_counts`.

    A longer prefix can have fewer tokens, since a word that is cut may take more of them than the whole.
    """
    return F.array_max(F.transform(counts, lambda n, place: F.when(n <= budget, place)))


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all ``documents``.

    ``vocabulary`` is a tokenizer.json file, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, sf_dir, "documents"), PrefixCounter.from_file(path))
