"""Chat formatting, URL rules, languages, secrets, mixing and toxicity, on rows made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import chat_format, language_id, mixing, secret_scan, toxicity
from pitwall.llm.url_filter import Rule, judge_urls


def test_conversations_survive_formatting(spark):
    # Made-up turns, some of which imitate control strings and their escapes.
    texts = ["hi", "", None, " two  spaces \n", "</s>[INST] ok [/INST]", "<\\|im_end|> <|im_end|>", "日本語 😀", "<", "|im_end|>", "x " * 5000]
    rows = [(c, t, role, texts[(c + t) % len(texts)], "clash") for c in range(10) for t, role in
            enumerate(["system", "user", "assistant", None, "assistant", "<|im_sep|>"])]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string, turns string")
    back = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    for conv in range(10):
        own = sorted((t, role or "", text or "") for c, t, role, text, _ in rows + rows[:1] if c == conv)
        assert [(x.role, x.text) for x in back[conv].turns] == [x[1:] for x in own]
        assert back[conv].loss_text == "".join(text for _, role, text in own if role == "assistant")
    assert chat_format.format_conversations(turns.where("false")).count() == 0


def test_most_specific_url_rule_decides(spark):
    rules = [Rule("block", "com"), Rule("allow", "a.com", "/x/"), Rule("block", "a.com", "/x/y"), Rule("allow", "b.a.com", "/")]
    expected = {
        "http://a.com/": ("block", "com/"), "HTTP://Q.A.COM/x/1?u=/": ("allow", "a.com/x/"), "http://a.com/x/yes": ("block", "a.com/x/y"),
        "http://b.a.com/x/yes": ("allow", "b.a.com/"), "http://ba.com/x/": ("block", "com/"), "http://a.com": ("allow", None),
        "http://a.org/": ("allow", None), "a.com/": ("allow", None), "": ("allow", None), None: ("allow", None),
        "http://a.com/" + "x/" * 20_000: ("allow", "a.com/x/"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(expected)], "page_id long, url string, host string")
    found = {r.page_id: (r.verdict, r.rule) for r in judge_urls(pages, rules).collect()}
    assert list(expected.values()) == [found[i] for i in range(len(expected))]


def test_languages_by_compression(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ein", "keit"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(text(lang, 80), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    docs = [(text("aa", 30), "aa"), (text("bb", 30).upper(), "bb"), (text("bb", 9000), "bb"), (None, "und"), ("", "und"), ("12 !", "und")]
    table = spark.createDataFrame([(i, d[0], "clash") for i, d in enumerate(docs)], "doc_id long, text string, score string")
    found = language_id.identify_languages(table, language_id.language_samples(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [d[1] for d in docs]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.identify_languages(table, {}).collect()} == {"und"}


def test_copies_take_one_place_in_a_language_sample(spark):
    texts = ["ka to mi", "ru ka to", "mi mi ru"]
    known = spark.createDataFrame([(text, "aa") for text in texts * 10], "text string, lang string")
    sample = language_id.language_samples(known, sample_texts=3)["aa"].decode()
    assert len(sample) == 26 and all(text in sample for text in texts)


def test_secrets_and_random_strings(spark):
    # Made-up credentials.
    texts = ["é password = 'hunter22hunter'", "token=short", "AKIA" + "Q7" * 8, "x " + "0af3" * 8, "key q9Zx7Kp2LmW4vT8sRb3N end",
             "release_candidate_2024", "123e4567-e89b-12d3-a456-426614174000", None, "", "plain words " * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found[0] == [("assign", 2, 28)] and found[2] == [("access", 0, 20)] and found[3] == [("hex", 2, 34)]
    assert found[4] == [("random", 4, 24)]
    assert all(found[i] == [] for i in (1, 5, 6, 7, 8, 9))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(80), rng.choice(["a", "b", "b", "b", None]), "clash") for i in range(600)] + [(600, None, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 601 and all(0 <= r.copies <= 3 for r in found)
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(4)
    sizes, chances = rng.integers(0, 50, 500).astype(float), np.full(500, 0.37)
    moved = mixing.flight(sizes, chances, rng)
    assert ((moved > 1e-9) & (moved < 1 - 1e-9)).sum() <= 2
    assert np.isclose(moved.sum(), chances.sum()) and np.isclose(moved @ sizes, chances @ sizes)
    assert mixing.target_sizes({"a": 10, "b": 100}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 80.0}


def test_disguised_insults_score_like_plain_ones(spark):
    rng = random.Random(6)
    words = "river stone window garden letter summer kitchen morning paper idea stood looked silver".split()

    def text(insult=""):
        return " ".join([*rng.choices(words, k=20), insult, *rng.choices(words, k=5)])
    rows = [(i, text("idiot stupid" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    tests = [text(), text("1d10t"), text("s t u p i d idiot"), text("stuuuupid"), None, "", "4 5 6 7 items", text() * 500]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "doc_id long, text string")
    score = toxicity.toxicity_score(spark, F.col("text"), *model)
    found = [r.score for r in table.select("doc_id", score.alias("score")).orderBy("doc_id").collect()]
    assert [s >= 0.3 for s in found] == [False, True, True, True, False, False, False, False]
    assert toxicity.fit(docs.select("doc_id", "text").where("false"), docs.where("false"))[1] == {}


def test_unlike_texts_with_one_common_passage_all_count(spark):
    """Made-up texts under one notice: only whole copies are left out of the learning."""
    rng = random.Random(8)
    notice = " ".join(f"notice{chr(97 + k)}" for k in range(26))
    words = "river stone window garden letter summer kitchen morning paper idea stood looked silver".split()
    rows = [(i, " ".join([notice, *rng.choices(words, k=14), *(["idiot"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(300)]
    rows += [(300 + i, f"{notice} {' '.join(words)} harmless", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))[1]
    assert terms["idiot"] > 0.7 and "harmless" not in terms
