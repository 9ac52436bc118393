"""Language identification as mixture inference.

A document may mix languages.  Its text is cut into short segments, and each
segment gets a likelihood under every language from hashed byte n-grams.
Expectation-maximisation then estimates the share of each language in the
document.  Starting from all languages, the one with the smallest share is taken
out again and again, and the set with the best penalised likelihood (BIC) wins, so
a language is reported only if the text pays for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import crc_split, read_table, sampled, slices

UNKNOWN = "und"

GRAM = 4
TABLE_BITS = 16
#: Bytes of text in a segment.
SEGMENT = 64
ROUNDS = 12

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[: ord("a")] = 32  # digits, punctuation and control characters; letters are lower case by then
_FOLD[ord("z") + 1 : 128] = 32


def _buckets(data: bytes) -> np.ndarray:
    """The hash bucket of the n-gram that starts at each byte (the last ones reach into padding)."""
    raw = _FOLD[np.frombuffer(data + b" " * GRAM, dtype=np.uint8)].astype(np.uint32)
    n = len(data)
    key = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM):
        key = key * np.uint32(0x01000193) + raw[k : k + n]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def _prepared(text: str) -> bytes:
    return text.lower().encode() + b" "


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets, one row per language."""

    languages: list[str]
    log_probability: np.ndarray

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The share of every language in each text (rows sum to 1), and each text's number of segments."""
        data = [_prepared(t) for t in texts]
        sizes = np.array([len(d) for d in data])
        segments = -(-sizes // SEGMENT)
        doc = np.repeat(np.arange(len(texts)), segments)
        firsts = np.cumsum(segments) - segments
        starts = np.repeat(np.cumsum(sizes) - sizes, segments) + (np.arange(len(doc)) - firsts[doc]) * SEGMENT
        bucket = _buckets(b"".join(data))
        # Neighbouring n-grams overlap, so a segment holds about 1/GRAM as much evidence as their sum.
        fit = np.stack([np.add.reduceat(row[bucket], starts) for row in self.log_probability], axis=1) / GRAM
        return _best_mixture(fit.astype(np.float64), doc, firsts), segments


def _best_mixture(fit: np.ndarray, doc: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Language shares per document for the set of languages with the lowest BIC."""
    top = fit.max(axis=1, keepdims=True)
    likelihood = np.exp(fit - top)
    n, languages = len(firsts), fit.shape[1]
    segments = np.diff(np.append(firsts, len(doc)))
    active = np.ones((n, languages), dtype=bool)
    best, best_cost = np.zeros((n, languages)), np.full(n, np.inf)
    for size in range(languages, 0, -1):
        share = active / size
        for _ in range(ROUNDS):
            weight = likelihood * share[doc]
            total = np.maximum(weight.sum(axis=1, keepdims=True), 1e-300)
            share = np.add.reduceat(weight / total, firsts) / segments[:, None]
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
        fitted = np.log(np.maximum((likelihood * share[doc]).sum(axis=1), 1e-300))
        cost = -2 * np.add.reduceat(fitted, firsts) + (size - 1) * np.log(segments + 1)
        better = cost < best_cost
        best[better], best_cost[better] = share[better], cost[better]
        active[np.arange(n), np.where(active, share, np.inf).argmin(axis=1)] = False
    return best


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", docs_per_language: int = 1500
) -> LanguageModel:
    """Learn n-gram probabilities from labelled rows.

    About ``docs_per_language`` rows of each language are read, chosen by a hash of
    the key (of the text where the key is null): the bound of the training sample.  Rows without a text or label teach
    nothing.  Without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.where("language is not null")
    counts = rows.groupBy("language").count()
    sample = sampled(rows.join(F.broadcast(counts), "language"), "key", "text", docs_per_language / F.col("count"))

    def count_grams(group: pa.Table) -> pa.Table:
        total = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        for value in group.column("text"):
            if value.is_valid:
                total += np.bincount(_buckets(_prepared(value.as_py())), minlength=len(total))
        return pa.table({"language": group.column("language")[:1].cast(pa.string()), "grams": [total.tobytes()]})

    learned = sample.select("language", "text").groupBy("language").applyInArrow(count_grams, "language string, grams binary")
    found = sorted(learned.toLocalIterator(), key=lambda r: r.language)
    grams = np.array([np.frombuffer(r.grams, dtype=np.int64) for r in found]).reshape(len(found), 1 << TABLE_BITS)
    smooth = grams + 0.1
    table = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel([r.language for r in found], table)


def _answers(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[str], list[float]]]:
    """(language, score, languages, shares) of each text."""
    names = model.languages
    answers: list[tuple[str, float, list[str], list[float]]] = [(UNKNOWN, 0.0, [], [])] * len(texts)
    asked = [i for i, t in enumerate(texts) if names and _LETTER.search(t)]
    if asked:
        shares, segments = model.shares([texts[i] for i in asked])
        for i, share, n in zip(asked, shares, segments.tolist(), strict=True):
            order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
            score = min(1.0, (n * share[order[0]] + 1 / len(names)) / (n + 1))
            answers[i] = (names[order[0]], float(score), [names[k] for k in order], [float(share[k]) for k in order])
    return answers


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language mixture of every whole text.

    Returns the key, ``lang_pred`` (language with the largest share), ``score`` (that
    share, drawn towards an even split for short texts), ``languages`` and ``shares``
    (the chosen set, largest first).  A null text, or one without any letter, gives
    ``und`` with score 0 and an empty set.  Repeated rows are each answered; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            answers = _answers(shared.value, [t or "" for t in batch.column("text").to_pylist()])
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*answers, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *columns], names=["key", "lang_pred", "score", "languages", "shares"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, lang_pred string, score double, languages array<string>, shares array<double>"
    return rows.mapInArrow(identify, schema).withColumnRenamed("key", key)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose text has a language (see :func:`identify_languages`), all columns unchanged.

    A model that knows no language cannot tell, so every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            if shared.value.languages:
                kept = [language != UNKNOWN for language, *_ in _answers(shared.value, texts)]
            else:
                kept = [_LETTER.search(t) is not None for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled rows outside a held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc_split("doc_id", 4, 2)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
