"""Ids beside nulls, repeated rows and very long texts, made up for the test."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed
from pitwall.llm import chat_format, language_id, mixing, near_dedup, secret_scan, toxicity
from pitwall.llm.order_minhash import with_fingerprint

IDS = [4611686018427387905, 4611686018427387907, None]  # as floats, the first two are equal


@pytest.fixture
def docs(spark):
    texts = ["one two three four five six", "one two three four five six", "seven"]
    return spark.createDataFrame([(i, t, "web") for i, t in zip(IDS, texts)], "doc_id long, text string, source string").coalesce(1)


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_long_ids_stay_exact_beside_a_null(spark, docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {IDS[0]: (IDS[0], True), IDS[1]: (IDS[0], False), None: (None, True)}
    assert _ids(language_id.identify_languages(docs, {"aa": b"one two", "bb": b"six seven"})) == IDS
    assert _ids(secret_scan.scan_secrets(docs)) == IDS
    assert _ids(mixing.mix_sources(docs)) == IDS
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), "text")
    back = chat_format.read_back(chat_format.format_conversations(turns).coalesce(1))
    assert _ids(back.withColumnRenamed("conv_id", "doc_id")) == IDS


def test_mix_keeps_rows_without_an_id_and_repeated_ones(spark, docs):
    rows = docs.union(docs).withColumn("copies", F.lit("clash"))
    found = mixed(spark, rows, "").collect()
    assert sorted((str(r.doc_id), r.text, r.copies) for r in found) == sorted((str(r.doc_id), r.text, 1) for r in rows.collect())


def test_numbers_are_not_letters(spark):
    texts = spark.createDataFrame([(0, "½ ² 7 _"), (1, None), (2, "ab")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(texts, {"aa": b"ab ab ab"}).collect()}
    assert found == {0: "und", 1: "und", 2: "aa"}


def test_a_passage_may_come_from_anywhere_in_a_text(spark):
    texts = spark.createDataFrame([(" ".join(f"{part}{k}" for part in ("ab", "cd", "ef", "gh") for _ in range(500)), "aa") for k in "xyzuvw"], "text string, lang string")
    sample = language_id.language_samples(texts, sample_chars=40)["aa"]
    assert any(part in sample for part in (b"cd", b"ef", b"gh"))


@pytest.mark.parametrize("text", ["ab" * 500_000, "a" * 500_000, "1a" * 300_000, "a b " * 300_000, "$" * 500_000])
def test_disguises_in_a_very_long_text(text):
    start = time.monotonic()
    restored = toxicity.Restorer(np.ones(toxicity._TRIPLES)).restore(text)
    assert len(restored) <= len(text) and time.monotonic() - start < 60


def test_many_secrets_in_one_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = secret_scan.load_vocabulary(file.read())
    text = "token=Zk3jR9qLx2Vb8Nw5Ty7Pu Qm4Xc8Hd1Rf6Bz0Ws3Ke " * 50_000  # made up
    known = secret_scan.known_forms(text)
    start = time.monotonic()
    found = secret_scan.random_strings(text, known, vocabulary, 2.0)
    assert len(known) == len(found) == 50_000 and time.monotonic() - start < 60
    assert all(text[a:b].startswith("Qm4") for _, a, b in found[:100])


def test_one_word_repeated_a_million_times(spark):
    texts = spark.createDataFrame([("word " * 1_000_000,), ("word " * 999_999,)], "text string")
    start = time.monotonic()
    prints = [r.f for r in with_fingerprint(texts, F.col("text"), "f").select("f").collect()]
    assert all(len(f) == 64 for f in prints) and time.monotonic() - start < 120
