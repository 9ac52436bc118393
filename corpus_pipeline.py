"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  All but the last return
documents with unchanged columns; the last returns where each document's tokens lie in
the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import read_table, staged
from paystream.llm.exact_dedup import drop_copies
from paystream.llm.language import fit_language_model, keep_known_languages
from paystream.llm.near_dedup import drop_near_duplicates
from paystream.llm.packing import VocabularyEncoder, pack_documents
from paystream.llm.secrets import redact_secrets


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the languages are learned from the labelled documents.

    If no document has a label, only those without any letter are dropped.
    """
    return keep_known_languages(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and keys by a mark; every document stays."""
    cleaned = redact_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, VocabularyEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
