"""Learned text operators on held-out rows of the given tables."""

import pytest
from paystream.llm import language, pii, toxicity
from pyspark.sql import functions as F


def test_language_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = language.document_languages(spark, small).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up documents: two sentences each, one with an insult if the document is toxic.
    rows = [(n, f"good day number {n % 7}. you {'grumblehead' if n % 4 == 0 else 'friend'} over there.", int(n % 4 == 0)) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300").drop("toxic"), docs.where("doc_id < 300"))
    for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect():
        assert r.predicted == int(r.doc_id % 4 == 0)
        text = rows[r.doc_id][1]
        assert all("grumblehead" in text[s.start : s.end] for s in r.sentences) and len(r.sentences) == r.predicted
    # The insult lies where the first part of a long text is full.
    long = "good day. " * (toxicity.BLOCK_BYTES // 10 - 1) + "you grumblehead over there. " + "good day. " * 9
    found = toxicity.score_toxicity(docs.limit(1).withColumn("text", F.lit(long)), model).first()
    assert [long[s.start : s.end] for s in found.sentences] == ["you grumblehead over there"]


def test_tagger_adds_loose_notation_and_keeps_patterns(spark):
    # Made-up phone numbers.
    rows = [(n, f"{'please ' * (n % 4)}call +1 ({200 + n % 700}) 555-{1000 + n} before {'noon' * (n % 3)}, order {n} is ready") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = pii.train_tagger(docs)
    spans = pii.spans_of(tagger, ["please call (333) 555-1234 before noon, order 5 is ready", "please call +1 (333) 555-1234 before noon"])
    assert spans[0] == [("likely_phone", 12, 26)]
    assert spans[1] == [("phone", 12, 29)]


def test_tagger_reads_addresses_with_any_spelling_of_at(spark):
    # Made-up addresses.
    names = ("anna", "berta", "carl", "doris", "emil", "frida", "gustav")
    rows = [(n, f"please write to {names[n % 7]}.{names[n % 5]}@{names[n % 3]}mail.com for more about it") for n in range(600)]
    tagger = pii.train_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    for at in ("(at)", "(AT)", "[AT]", " at ", " At ", "\nat "):
        address = f"anna.carl{at}bertamail.com"
        assert pii.spans_of(tagger, [f"please write to {address} for more about it"]) == [[("likely_email", 16, 16 + len(address))]], at


@pytest.mark.parametrize("text", ["", "no data here", "in 2019 there were 12 people"])
def test_clean_texts_stay_clean(spark, text):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").withColumn("text", F.lit(text))
    assert pii.find_personal_data(docs, pii.train_tagger(docs)).first().spans == []
