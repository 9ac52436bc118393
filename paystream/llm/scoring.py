"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Counts of word pairs are quantised to powers of two.  A pair of level q is entered q times,
as (pair, 1) to (pair, q), so asking for 1, 2, ... until the answer is no gives its level.
The filter has a fixed largest size, is built in segments on the workers and is then
broadcast.  It holds the frequent pairs.  Where it has room for all pairs seen twice, a pair of
a training text that is not in it was seen once.  All other pairs are joined with the full list
of counts and quantised alike, so a score does not depend on how many pairs the filter has room
for.  A pair of words is scored by its count, rounded down to its level so that the chances
after a word add up to one at most, and smoothed with the count of the word.

Counts of words are exact.  Those of the most frequent words are broadcast as a table of
bounded size.  If that has room for all words seen twice, any other word of a training text was
seen once; the remaining rare words are joined with the full list of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import collect_bitmap, crc_split, in_bitmap, power_of_two, read_table, slices, staged, text_bytes
from paystream.llm.wordhash import mix, word_hashes

#: The hash that stands for the end of a text, which is also what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Words whose exact counts are broadcast, at most (32 MB).
FREQUENT_WORDS = 1 << 21
#: Bits of the filter at most (32 MB), bits per entry, and probes per entry.
MOST_BITS = 1 << 28
BITS_PER_ENTRY = 10
PROBES = 4
SEGMENTS = 1024
#: Places in the bitmap of pairs that are looked up in the full list (16 MB).
ASKED_PLACES = 1 << 27
#: Weight of the pair's own frequency against the word's.
PAIR_WEIGHT = 0.3


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, and the number of tokens of each text."""
    hashes, counts = word_hashes(texts)
    tokens = np.full(len(hashes) + len(texts), END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[np.cumsum(counts + 1) - 1] = False
    tokens[inside] = hashes
    return tokens, counts + 1


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first token of a text follows an END."""
    before = np.concatenate([np.array([END]), tokens[:-1]]) if len(tokens) else tokens
    return mix(before * np.uint64(3) + tokens)


class CountFilter:
    """Levels of n-gram counts: level q stands for counts of ``base * 2**(q-1)`` and more."""

    def __init__(self, bits: np.ndarray, base: int) -> None:
        self.bits, self.base = bits, base

    @staticmethod
    def places(grams: np.ndarray, level: int | np.ndarray, segment_bits: int) -> np.ndarray:
        """Where an entry sets bits inside its segment, one row per probe."""
        first = mix(grams + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, dtype=np.uint64))
        step = (first >> np.uint64(32)) | np.uint64(1)
        return np.stack([(first + np.uint64(k) * step) & np.uint64(segment_bits - 1) for k in range(PROBES)])

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of every n-gram, 0 if it is not in the filter."""
        found = np.zeros(len(grams), dtype=np.int64)
        alive = np.arange(len(grams))
        segment_bits = 8 * self.bits.shape[1]
        level = 1
        while len(alive):
            asked = grams[alive]
            segment = (asked & np.uint64(SEGMENTS - 1)).astype(np.int64)
            hit = np.ones(len(alive), dtype=bool)
            for place in self.places(asked, level, segment_bits).astype(np.int64):
                hit &= (self.bits[segment, place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
            alive = alive[hit]
            found[alive] = level
            level += 1
        return found

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The least count of each n-gram's level, 0 if it is not in the filter."""
        levels = self.levels(grams)
        return np.where(levels > 0, self.base * 2.0 ** (levels - 1), 0.0)


@dataclass
class WordCounts:
    """Exact counts of all words seen at least ``least`` times, sorted by hash, and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    least: int
    tokens: int
    distinct: int

    def find(self, words: np.ndarray) -> np.ndarray:
        """The count of each word, -1 if it is not known."""
        missing = 0 if self.least == 1 else -1
        if not len(self.words):
            return np.full(len(words), missing)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], missing)


def _count_grams(docs: DataFrame, text: str) -> DataFrame:
    """(is_pair, gram, count) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            tokens, _ = tokens_of(text_bytes(batch.column("text")))
            for is_pair, grams in ((False, tokens), (True, pairs_of(tokens))):
                found, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(is_pair, len(found)), pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["is_pair", "gram", "count"],
                )

    grams = docs.select(F.col(text).alias("text")).mapInArrow(count, "is_pair boolean, gram long, count long")
    return grams.groupBy("is_pair", "gram").agg(F.sum("count").alias("count"))


def _level(base: int) -> Column:
    return F.floor(F.log2(F.col("count") / base)).cast("int") + 1


def _least() -> Column:
    """The least count of a count's level, as the filter gives it."""
    return F.pow(F.lit(2.0), _level(1) - 1)


def _count_filter(grams: DataFrame) -> CountFilter:
    """Enter all n-grams seen at least ``base`` times, the smallest power of two for which they fit."""
    sizes = {r.level: r["count"] for r in grams.where("count > 1").groupBy(_level(1).alias("level")).count().toLocalIterator()}
    entries = lambda start: sum(n * (level - start + 1) for level, n in sizes.items() if level >= start)
    start = 2
    while entries(start) * BITS_PER_ENTRY > MOST_BITS:
        start += 1
    base = 2 ** (start - 1)
    segment_bits = power_of_two(entries(start) * BITS_PER_ENTRY, SEGMENTS * 64, MOST_BITS) // SEGMENTS

    def build(rows: pa.Table) -> pa.Table:
        names = rows.column("gram").to_numpy().view(np.uint64)
        levels = rows.column("level").to_numpy()
        bits = np.zeros(segment_bits, dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            bits[CountFilter.places(names[levels >= level], level, segment_bits).astype(np.int64)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"segment": rows.column("segment")[:1], "bits": pa.array([packed], pa.binary())})

    segment = F.col("gram").bitwiseAND(F.lit(SEGMENTS - 1)).cast("int")
    kept = grams.where(F.col("count") >= base).select("gram", _level(base).alias("level"), segment.alias("segment"))
    out = np.zeros((SEGMENTS, segment_bits // 8), dtype=np.uint8)
    for row in kept.groupBy("segment").applyInArrow(build, "segment int, bits binary").toLocalIterator():
        out[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return CountFilter(out, base)


def _word_counts(words: DataFrame) -> WordCounts:
    """Take the words seen at least ``least`` times, the smallest power of two for which they fit."""
    levels = words.groupBy(_level(1).alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens")).collect()
    least = 1
    while sum(r.words for r in levels if 1 << (r.level - 1) >= least) > FREQUENT_WORDS:
        least *= 2
    top = words.where(F.col("count") >= least).select("gram", "count").toArrow()
    names = top.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(names)
    counts = top.column("count").to_numpy()[order]
    return WordCounts(names[order], counts, least, sum(r.tokens for r in levels), sum(r.words for r in levels))


def _lists(chosen: np.ndarray, sizes: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """For each text, a list of structs with the columns' values at its chosen tokens."""
    ends = np.cumsum(np.add.reduceat(chosen, np.cumsum(sizes) - sizes, dtype=np.int64))
    values = pa.StructArray.from_arrays(
        [pa.array(c[chosen].view(np.int64) if c.dtype == np.uint64 else c[chosen]) for c in columns.values()], names=list(columns)
    )
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _only_asked(pairs: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of the long list ``pairs`` that may be among those asked for, so that few of the others are shuffled."""
    cells = asked.select(F.col("gram").bitwiseAND(F.lit(ASKED_PLACES - 1)).alias("cell"))
    bits = pairs.sparkSession.sparkContext.broadcast(collect_bitmap(cells, "cell", ASKED_PLACES))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(bits.value, batch.column("gram").to_numpy().view(np.uint64))))

    return pairs.mapInArrow(choose, pairs.schema)


def _pair_gains(scored: DataFrame, grams: DataFrame, space: float) -> DataFrame:
    """(row, pair_gain): what the pairs that were left to the full list of counts add to each text's score."""
    loose = scored.select("row", F.inline("loose"))
    for side in ("before", "word"):
        named = grams.where("not is_pair").select(F.col("gram").alias(side), F.col("count").alias("found"))
        n = F.coalesce("found", f"n_{side}").alias(f"n_{side}")
        loose = loose.join(named, side, "left").select(*[c for c in loose.columns if c not in (side, f"n_{side}")], n)
    weight = gain_weight(F.greatest("n_before", F.lit(1)), F.greatest("n_word", F.lit(0)), space)
    asked = scored.select("row", F.inline("pairs")).unionByName(loose.select("row", "gram", weight.alias("weight")))
    pairs = grams.where("is_pair").select("gram", _least().alias("least"))
    either = scored.select(F.explode(F.concat("pairs.gram", "loose.gram")).alias("gram"))
    seen = asked.join(_only_asked(pairs, either), "gram")
    return seen.groupBy("row").agg(F.sum(F.log10(1 + F.col("least") * F.col("weight"))).alias("pair_gain"))


def gain_weight(before: np.ndarray | Column, word: np.ndarray | Column, space: float) -> np.ndarray | Column:
    """What each occurrence of a pair adds to the chance of its word, relative to the word's chance alone."""
    return PAIR_WEIGHT / (1 - PAIR_WEIGHT) * space / (before * (word + 0.5))


def score_documents(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", trained: Column | None = None
) -> DataFrame:
    """Score every whole text of ``docs`` with counts from all texts of ``training``.

    ``trained`` is true for rows of ``docs`` that are among the training texts, by default
    for none.  It saves looking up pairs that such a text has alone, and changes no score.

    A-Z count as a-z; tokens are the words and one end.  Returns the key, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-half unigram
    log10 probability from exact counts) and ``score`` (log10 probability under the smoothed
    pair model).  A null or empty text is its end alone.  Repeated rows are each scored,
    other columns are not read, and an empty table gives an empty result.  Without training
    texts every token has the same probability.

    After a known word, a token has the chance ``w * pair / before + (1 - w) * alone``.  That is
    ``(1 - w) * alone`` times a gain, which is 1 for pairs never seen.  A text's words and end
    are also what its tokens follow, so ``score`` is ``base_score``, ``n_known`` times the
    logarithm of ``1 - w``, and the logarithms of the gains.
    """
    context = docs.sparkSession.sparkContext
    grams = staged(_count_grams(training, text), "grams")
    words = grams.where("not is_pair")
    totals = _word_counts(words)
    model = context.broadcast((totals, _count_filter(grams.where("is_pair"))))
    space = totals.tokens + 0.5 * (totals.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counted = model.value
        for batch in slices(batches, "text"):
            tokens, sizes = tokens_of(text_bytes(batch.column("text")))
            firsts = np.cumsum(sizes) - sizes
            distinct, at = np.unique(tokens, return_inverse=True)
            exact = frequent.find(distinct)[at]
            in_training = np.repeat(batch.column("trained").to_numpy(zero_copy_only=False), sizes)
            if frequent.least == 2:
                exact[in_training & (exact < 0)] = 1
            rare = exact < 0
            base = np.add.reduceat(np.where(rare, 0.0, np.log10((np.maximum(exact, 0) + 0.5) / space)), firsts)
            previous = np.concatenate([np.array([END]), tokens[:-1]])
            before = np.concatenate([frequent.find(np.array([END])), exact[:-1]])
            pairs = pairs_of(tokens)
            plain = ~rare & (before >= 0)
            least = np.zeros(len(tokens))
            least[plain] = counted.counts(pairs[plain])
            if counted.base == 2:
                least[plain & in_training & (least == 0)] = 1.0
            # The filter may take a pair for a more frequent one, but no pair is more frequent than its first word.
            weight = gain_weight(np.maximum(before, 1), np.maximum(exact, 0), space)
            gain = np.log10(1 + np.minimum(least, np.maximum(before, 1)) * weight)
            # A word whose count is known needs no search: the pair's hash, which no word has, stands in for it.
            loose = {"before": np.where(before < 0, previous, pairs), "word": np.where(rare, tokens, pairs)}
            known = {"gram": pairs, "n_before": before, "n_word": exact}
            asked = plain & (least == 0) & (before > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(sizes),
                    pa.array(np.add.reduceat(~rare, firsts, dtype=np.int64)),
                    pa.array(base),
                    pa.array(np.add.reduceat(gain, firsts)),
                    _lists(rare, sizes, gram=tokens),
                    _lists(asked, sizes, gram=pairs, weight=weight),
                    _lists(~plain, sizes, **known, **loose),
                ],
                names=["key", "n_tokens", "n_known", "base_score", "gain", "rare", "pairs", "loose"],
            )

    among = F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), among.alias("trained"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"""key {kind}, n_tokens long, n_known long, base_score double, gain double, rare array<struct<gram: long>>,
        pairs array<struct<gram: long, weight: double>>,
        loose array<struct<gram: long, n_before: long, n_word: long, before: long, word: long>>"""
    scored = staged(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    seen = scored.select("row", F.inline("rare")).groupBy("row", "gram").agg(F.count(F.lit(1)).alias("times"))
    looked_up = seen.join(words.select("gram", "count"), "gram", "left")
    share = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / F.lit(space))
    more = looked_up.groupBy("row").agg(
        F.sum(F.col("times") * share).alias("rare_score"), F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("rare_known")
    )
    n_known = F.col("n_known") + F.coalesce("rare_known", F.lit(0))
    base_score = F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))
    gains = F.col("gain") + F.coalesce("pair_gain", F.lit(0.0))
    return (
        scored.drop("rare", "pairs", "loose")
        .join(more, "row", "left")
        .join(_pair_gains(scored, grams, space), "row", "left")
        .select(
            F.col("key").alias(key),
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(totals.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + n_known * math.log10(1 - PAIR_WEIGHT) + gains).alias("score"),
        )
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``, with counts from those outside a held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc_split("doc_id", 5, 1)
    scored = score_documents(docs, docs.where(~held_out), trained=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
