"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is a bag of sentences.  Each sentence gets a probability from a linear model
over its words and word stems, and the document is toxic if any sentence is (noisy-or):
``1 - product(1 - p)``.  The model is trained through that formula from document labels
alone, and afterwards it tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import crc_split, read_table, slices, text_bytes
from paystream.llm.wordhash import BLOCK_BYTES, IS_LETTER, block_words, cut_text

FEATURE_BITS = 18
#: Bytes of a word that count as its stem.
STEM = 5
#: Training texts whose words are held in memory at once.
TRAINED_TOGETHER = 250
#: A sentence is reported from this probability on.
OFFENDING = 0.5

SENTENCE_ENDS = b".!?\n"
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(SENTENCE_ENDS)] = True


@dataclass
class Sentences:
    """Words of a block of texts, grouped by sentence; ``features`` has a row for words and one for their stems."""

    features: np.ndarray
    first_word: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(texts: list[bytes]) -> Sentences:
    """The sentences that have a word, with their place in code points."""
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, *hashes = block_words(data, IS_LETTER, STEM)
    ends = np.flatnonzero(_ENDS[raw])
    sentence = np.searchsorted(ends, starts)
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(bounds, starts[first], side="right") - 1
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    origin = points[bounds[text]]
    features = (np.stack(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return Sentences(features, first, text, points[starts[first]] - origin, points[ends[sentence[first]]] - origin)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass
class ToxicityModel:
    """A weight per hashed word and a bias, for the log-odds of a sentence."""

    weights: np.ndarray
    bias: float

    def log_odds(self, sentences: Sentences) -> np.ndarray:
        if not len(sentences.first_word):
            return np.zeros(0)
        return np.add.reduceat(self.weights[sentences.features].sum(axis=0), sentences.first_word) + self.bias

    def clean(self, log_odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The log-probability of each text that none of its sentences is toxic."""
        return -np.bincount(text, weights=np.logaddexp(0, log_odds), minlength=texts)


def _telling(texts: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Words that toxic texts hold more or less often than chance explains (four standard deviations)."""
    spread = np.sqrt(np.maximum(texts * share * (1 - share), 1e-12))
    return (texts >= 3) & (np.abs(toxic - texts * share) >= 4 * spread)


def _word_places(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(feature, sentence of each feature, text of each sentence), for a few hundred texts at a time."""
    for at in range(0, len(texts), TRAINED_TOGETHER):
        found = split_sentences(texts[at : at + TRAINED_TOGETHER])
        words = np.diff(np.append(found.first_word, found.features.shape[1]))
        yield found.features.reshape(-1), np.tile(np.repeat(np.arange(len(words)), words), 2), found.text + at


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Fit the noisy-or model by Adam on the mean log-likelihood of the labels.

    Only words whose presence goes with the label get a weight, so names and rare words
    of the training texts are not learned by heart.
    """
    size = 1 << FEATURE_BITS
    model = ToxicityModel(np.zeros(size), -6.0)
    held, toxic = np.zeros(size), np.zeros(size)
    for features, sentence, text in _word_places(texts):
        word, source = np.divmod(np.unique(features * len(labels) + text[sentence]), len(labels))
        held += np.bincount(word, minlength=size)
        toxic += np.bincount(word, weights=labels[source], minlength=size)
    telling = _telling(held, toxic, labels.mean() if len(labels) else 0.0)
    feature_of, names = np.zeros(size, dtype=np.int64), np.flatnonzero(telling)
    feature_of[names] = np.arange(len(names))
    parts, sentences = [], 0
    for features, sentence, text in _word_places(texts):
        chosen = telling[features]
        parts.append((feature_of[features[chosen]], sentence[chosen] + sentences, text))
        sentences += len(text)
    if not sentences:
        return model
    feature, sentence, text = (np.concatenate(part) for part in zip(*parts, strict=True))
    weights, first, second = (np.zeros(len(names) + 1) for _ in range(3))
    weights[-1] = model.bias
    for step in range(1, rounds + 1):
        odds = np.bincount(sentence, weights=weights[feature], minlength=sentences) + weights[-1]
        clean = np.minimum(model.clean(odds, text, len(labels)), -1e-9)
        # The slope of the log-likelihood by each text's log-probability of being clean.
        slope = np.where(labels > 0, -np.exp(clean) / -np.expm1(clean), 1.0) / len(labels)
        by_sentence = -slope[text] * _chance(odds)
        gradient = np.append(np.bincount(feature, weights=by_sentence[sentence], minlength=len(names)), by_sentence.sum())
        gradient[:-1] -= penalty * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    model.weights[names], model.bias = weights[:-1], float(weights[-1])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 12_000) -> ToxicityModel:
    """Train on about ``most`` labelled documents (the bound of the sample), chosen by a hash of the key.

    Several labels for one key count as toxic if any is.  Null keys and labels teach nothing.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chance = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    sample = known.where(chance * known.count() < most).withColumnRenamed(key, "key")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
    texts, marks = [], []
    for row in rows.join(F.broadcast(sample), "key").select("text", "label").toLocalIterator():
        texts.append(row.text.encode())
        marks.append(row.label)
    return train(texts, np.array(marks))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The toxicity of every whole text and the sentences to blame.

    Returns the key, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``sentences``,
    an array of start, end (code points) and score of each offending sentence.  A null or
    empty text has no sentence and scores 0.  A text above 1 MB is read in parts cut between
    sentences; only a sentence that is longer than that is scored in parts.  Repeated rows are
    each scored, other columns are not read, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text", BLOCK_BYTES):
            texts = text_bytes(batch.column("text"))
            clean, blamed = np.zeros(len(texts)), [[] for _ in texts]
            parts = cut_text(texts[0], SENTENCE_ENDS) if len(texts) == 1 else [None]
            moved = 0
            for part in parts:
                found = split_sentences(texts if part is None else [part])
                odds = model.log_odds(found)
                clean += model.clean(odds, found.text, len(texts))
                chance = _chance(odds)
                for n in np.flatnonzero(chance >= OFFENDING).tolist():
                    span = {"start": int(found.start[n]) + moved, "end": int(found.end[n]) + moved, "score": float(chance[n])}
                    blamed[found.text[n]].append(span)
                moved += 0 if part is None else len(part.decode(errors="replace"))
            toxic = np.clip(-np.expm1(clean), 0.0, 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(toxic), pa.array((toxic >= 0.5).astype(np.int32)), pa.array(blamed, spans)],
                names=["key", "score", "predicted", "sentences"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, score double, predicted int, sentences array<struct<start: long, end: long, score: double>>"
    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside a held-out fifth."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = crc_split("doc_id", 5, 0)
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentences")
