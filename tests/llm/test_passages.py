"""Repeated lines and benchmark passages against plain loops, on rows made up for the test."""

import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import without_boilerplate
from pitwall.llm import line_dedup
from pitwall.llm.decontaminate import contamination, drop_contaminated
from pitwall.llm.line_dedup import _filter_size, drop_repeated_lines
from pitwall.llm.order_minhash import fingerprint_text, likeness, with_fingerprint

SCHEMA = "doc_id long, text string, line string, id string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_lines_that_documents_share(spark):
    texts = ["Menu\nfirst", " menu \nsecond\nsecond", "MENU\t", None, "", "\n", "É\nthird", "é\nlast\n" + "x" * 200_000]
    found = {r.doc_id: (r.text, r._n_lines, r._n_dropped) for r in
             drop_repeated_lines(_docs(spark, texts), keep_first=False, max_filter_bits=1 << 16).collect()}
    assert found == {0: ("first", 2, 1), 1: ("second\nsecond", 3, 1), 2: ("", 1, 1), 3: (None, 1, 0), 4: ("", 1, 0),
                     5: ("\n", 2, 0), 6: (texts[6], 2, 0), 7: (texts[7], 3, 0)}
    first = {r.doc_id: r.text for r in drop_repeated_lines(_docs(spark, texts), max_filter_bits=1 << 16).collect()}
    assert (first[0], first[1], first[2]) == ("Menu\nfirst", "second\nsecond", "")
    assert drop_repeated_lines(_docs(spark, []), max_filter_bits=1 << 16).count() == 0


def test_filters_grow_with_the_lines(spark):
    docs = _docs(spark, ["a\nb\nc\nd" * 5000, None, ""])
    assert _filter_size(docs, 1 << 31) == 1 << 16 and _filter_size(docs, 1 << 31) * 2 == _filter_size(docs.union(docs), 1 << 31)
    assert _filter_size(docs.union(docs), 1 << 16) == 1 << 16 == _filter_size(docs.where("false"), 1 << 31)


def test_lines_passed_on_in_parts_still_count(spark, monkeypatch):
    """Every part of a task holds few lines here, so repeats meet only where the parts are merged."""
    monkeypatch.setattr(line_dedup, "_HELD_LINES", 3)
    texts = [f"own {k}\nshared {k % 40}\nother {k}" for k in range(80)]
    found = drop_repeated_lines(_docs(spark, texts).coalesce(1), keep_first=False)
    assert {r.doc_id: r.text for r in found.collect()} == {k: f"own {k}\nother {k}" for k in range(80)}


def test_an_overfull_filter_changes_nothing(spark):
    texts = [f"shared {k % 700}\nown {k}" for k in range(1400)] * 2
    texts = [f"{t} {k // 1400}" for k, t in enumerate(texts)]
    large, small = (drop_repeated_lines(_docs(spark, texts), max_filter_bits=bits).select("doc_id", "text") for bits in (1 << 20, 1 << 16))
    assert large.exceptAll(small).isEmpty() and small.exceptAll(large).isEmpty()


def test_two_documents_are_enough_for_a_long_passage(spark):
    passage, fifty = " ".join(f"w{k}" for k in range(51)), " ".join(f"v{k}" for k in range(50))
    texts = [f"{passage}\n{fifty}\nfirst", f"second\n{passage.upper()} \n{fifty}", passage]
    docs = _docs(spark, texts).withColumn("n_chars", F.length("text"))
    found = {r.doc_id: (r.text, r.n_chars) for r in without_boilerplate(spark, docs, "").collect()}
    assert found == {0: (texts[0], len(texts[0])), 1: (f"second\n{fifty}", len(fifty) + 7)}


def _hits(text, items):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in [text, *items]]
    doc, hit, found = words[0], set(), set()
    for name, item in enumerate(words[1:]):
        n = min(10, len(item))
        windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(doc) - n + 1):
            if tuple(doc[k:k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


def test_benchmark_windows_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(50)] + ["Été", "été", "7"]
    items = [" ".join(rng.choices(words, k=n)) for n in (10, 25, 40, 9, 3, 1)] + ["same " * 15, "", None]
    texts = [None, "", "w1", "same " * 40, "same " * 9]
    for _ in range(30):
        text = rng.choices(words[:30], k=rng.randrange(60))
        part = rng.choice(items[:4]).split()
        start = rng.randrange(len(part))
        texts.append(" ".join(text[:20]) + "," + " ".join(part[start:start + rng.randrange(5, 30)]).upper() + "! " + " ".join(text[20:]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = _docs(spark, texts)
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in contamination(docs, benchmark).collect()}
    expected = {i: _hits(t, items) for i, t in enumerate(texts)}
    assert found == expected
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}
    assert contamination(docs.where("false"), benchmark).count() == 0
    assert contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(3000)]
    base = rng.choices(words, k=600)
    edited, moved, other = [*base[:590], "new"], [*base[300:], *base[:300]], rng.choices(words, k=600)
    shuffled = rng.sample(base, 600)
    texts = [" ".join(t) for t in (base, base, edited, moved, shuffled, other)] + ["", None, "one", "again " * 5000]
    rows = with_fingerprint(_docs(spark, texts), F.col("text"), "print").select("doc_id", "print", fingerprint_text(F.col("print")).alias("s"))
    first = rows.where("doc_id = 0").select(F.col("print").alias("first"))
    near = {r.doc_id: r.near for r in rows.crossJoin(first).select("doc_id", likeness(F.col("print"), F.col("first")).alias("near")).collect()}
    text = {r.doc_id: r.s for r in rows.collect()}
    assert text[0] == text[1] and near[1] == 1.0
    assert near[2] > 0.8 > near[3] > near[5] and near[4] < 0.1 and near[5] < 0.1
    assert text[6] == text[7] == "" and len(text[8]) == 7 and near[6] == 0.0
