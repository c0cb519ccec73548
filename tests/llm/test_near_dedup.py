"""Near duplicates against a comparison of all pairs, on rows made up for the test."""

import random

from pitwall.llm import near_dedup
from pitwall.operators.components import connected_components
from pitwall.llm.near_dedup import drop_near_duplicates, near_duplicates, shingle_set

SCHEMA = "doc_id long, text string, component_id string, key string, n long"


def _made_up_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = {}
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 300]))]
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = "edited"
            texts[len(texts)] = " ".join(copy)
    for text in (None, "", " \n\t", "one", "ONE", "one two", "É", "é", "long " * 30_000):
        texts[len(texts)] = text
    return texts


def _all_pairs(texts, words, percent):
    sets = {i: set(shingle_set(t, words).tolist()) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_groups_equal_those_of_all_pairs(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=4).collect()}
    assert found == _all_pairs(texts, 4, 80)


def _made_up_forms():
    """Texts from one template, mostly about 75 % alike, and pairs of them that are about 83 % alike."""
    rng = random.Random(11)
    template = [f"w{k}" for k in range(800)]

    def filled(edits):
        return " ".join(edits.get(k, word) for k, word in enumerate(template))
    texts = []
    for doc in range(400):
        edits = {k: f"d{doc}" for k in rng.sample(range(800), 14)}
        texts.append(filled(edits))
        if doc % 8 == 0:
            kept = dict(rng.sample(sorted(edits.items()), 5))
            texts.append(filled({**{k: f"e{doc}" for k in rng.sample(range(800), 9)}, **kept}))
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_copies_within_a_template_family_are_found(spark, monkeypatch):
    texts = _made_up_forms()
    expected = _all_pairs(texts, 4, 80)
    assert 40 < sum(not kept for _, _, kept in expected.values()) < 100
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], SCHEMA)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=4).collect()} == expected
    monkeypatch.setattr(near_dedup, "_CELL_SHINGLES", 50_000)  # several blocks
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=4).collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", "", "", 0), (5, "a b c d e f", "", "", 0), (3, "A b c d e f", "", "", 0),
                                  (None, "a b c d e f", "", "", 0)], SCHEMA)
    found = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(-1, None, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3]
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    links += [(7, 7), (None, 3), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, **{k: 100 for k in range(101, 140)}, 201: 200, 202: 200}
