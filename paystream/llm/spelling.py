"""Spelling variants: words of a corpus that differ in one letter, grouped under the most frequent form.

Two words that differ in one inserted, deleted or replaced letter still share most of their
bigrams.  Each word gets a prefix: its three rarest bigrams, more where one is repeated.  From these, two
that don't overlap are its pivots, chosen by dynamic programming so that few words have
them.  One change of a letter can touch only one of the two.  So of two near words, the one
whose prefix ends earlier in the order of rareness has a pivot that lies in the other's
prefix, at the same place or one beside it.  Words that meet this way are then compared.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import staged

#: A word is a run of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Rarest bigrams in a word's prefix: one edit touches two bigrams at most, so one of three is left.
PREFIX = 3
PIVOTS = 2


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(``word``, ``n``): every word of the whole texts, A-Z as a-z, with its number of occurrences."""
    runs = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def cheapest_apart(places: list[int], costs: list[int], wanted: int = PIVOTS) -> list[int]:
    """Indexes of ``wanted`` bigrams that don't overlap, with the least total cost; ``places`` ascend."""
    none = (float("inf"), [])
    best = [[(0, [])] + [none] * wanted]  # best[i][k]: k of the first i bigrams
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        apart = best[bisect_right(places, place - 2, hi=i)]
        taken = [(total + cost, [*chosen, i]) for total, chosen in apart[:-1]]
        best.append([best[i][0], *map(min, best[i][1:], taken)])
    return best[-1][wanted][1]


def _grams(words: DataFrame, order: dict[str, int], costs: dict[str, int]) -> DataFrame:
    """One row per word and bigram of its prefix: ``gram`` and ``end`` (of the prefix) as ranks, ``place``, ``pivot``."""
    shared = words.sparkSession.sparkContext.broadcast((order, costs))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, costs = shared.value
        for batch in batches:
            rows: list[tuple[int, int, int, int, bool]] = []
            for source, word in enumerate(batch.column("word").to_pylist()):
                ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
                end = sorted(ranks)[PREFIX - 1]
                places = [i for i, rank in enumerate(ranks) if rank <= end]
                pivots = {places[i] for i in cheapest_apart(places, [costs[word[i : i + 2]] for i in places])}
                rows += [(source, ranks[i], end, i, i in pivots) for i in places]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kept = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(kept), batch.column("n").take(kept), *[pa.array(c, pa.int32()) for c in columns[1:4]], pa.array(columns[4], pa.bool_())],
                names=["word", "n", "gram", "end", "place", "pivot"],
            )

    return words.select("word", "n").mapInArrow(choose, "word string, n long, gram int, end int, place int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ in exactly one letter, once each: ``a``, ``n_a``, ``b``, ``n_b`` with a before b.

    ``words`` has distinct words of four letters or more in ``word`` and their counts in ``n``.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    # There are at most as many bigrams as pairs of letters in the alphabet, about 8,000.
    costs = {r.gram: r["count"] for r in pairs.groupBy("gram").count().collect()}
    order = {gram: rank for rank, gram in enumerate(sorted(costs, key=lambda g: (costs[g], g)))}
    grams = staged(_grams(words, order, costs), "grams").withColumn("length", F.length("word"))

    # (place, length) of the pivot in the other word: a letter replaced, one more, or one less.
    seen = F.inline(F.array(*[F.struct((F.col("place") + p).alias("place"), (F.col("length") + n).alias("length")) for p, n in ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))]))
    pivots = grams.where("pivot").select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("end").alias("end_a"), "gram", seen)
    others = grams.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("end").alias("end_b"), "gram", "place", "length")
    met = (F.col("end_a") <= F.col("end_b")) & (F.levenshtein("a", "b", 1) == 1)
    found = pivots.join(others, ["gram", "place", "length"]).where(met)
    one, two = F.struct(F.col("a").alias("word"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"))
    both = found.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two")).distinct()
    return both.select(F.col("one.word").alias("a"), F.col("one.n").alias("n_a"), F.col("two.word").alias("b"), F.col("two.n").alias("n_b"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for each (``word``, ``form``): the last word reached from form to form.

    Every round doubles the steps taken, and a form is more frequent than its word, so there are few rounds.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(reached.join(ahead, "root", "left"), "roots")
        reached = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """The words of a corpus with the more frequent word that each is probably a variant of.

    Words are runs of Latin letters, A-Z as a-z, with at least ``least_letters`` letters (four or more) and
    ``least_count`` occurrences over all texts.  Two words are near if they differ in one
    inserted, deleted or replaced letter.  Returns one row per word: ``word``, ``form`` (its
    most frequent near word, of equal ones the first in code-point order, if that occurs at least ``factor`` times as
    often, else null), ``root`` (where following forms ends; the word itself if it has none),
    ``n`` (occurrences), ``n_near`` (number of near words) and ``form_n`` (the form's n).

    Null and empty texts have no words, repeated rows count each, other columns are not read,
    and an empty table gives an empty result.
    """
    words = staged(count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    pairs = near_words(words)
    side = lambda word, near: F.struct(F.col(word).alias("word"), (-F.col(f"n_{near}")).alias("less"), F.col(near).alias("near"))
    near = pairs.select(F.inline(F.array(side("a", "b"), side("b", "a")))).groupBy("word")
    near = near.agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form: Column = -F.col("best.less") >= factor * F.col("n")
    found = staged(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "variants",
    )
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
