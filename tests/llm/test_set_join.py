"""Links between shingle sets, compared with all pairs."""

import random

import pytest

from pitwall.llm import set_join
from pitwall.llm.near_dedup import shingle_set
from pitwall.llm.set_join import prefix_size, scan_from, similar_sets


def _components(rows, words, percent):
    """Smallest reachable id of each row, by comparing all pairs."""
    sets = {i: set(shingle_set(text, words).tolist()) for i, text in rows if i is not None}
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least, {i: len(s) for i, s in sets.items()}


def _texts():
    """Made-up texts: families of edited copies, short ones, one phrase that many share, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    phrase = " ".join(draw.choices(vocabulary, k=12))
    texts = []
    for _ in range(6):
        base = draw.choices(vocabulary, k=draw.choice([12, 40, 120, 300]))
        for edits in (0, 0, 1, 1, 2, 3, 5, 9, 20):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [phrase + " " + " ".join(draw.choices(vocabulary, k=k)) for k in range(1, 30)]
    texts += ["", None, " \t\n", "one", "One", "one two", "one two ", "one two three"]
    return [(2**61 + 3 * k, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("percent,long_list", [(90, 64), (90, 3), (60, 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, percent, long_list):
    monkeypatch.setattr(set_join, "LONG_LIST", long_list)
    rows = _texts()
    docs = spark.createDataFrame(rows + [(None, rows[0][1]), rows[3]], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS n", "'x' AS key", "2 AS component_id")
    least, sizes = _components(rows, 3, percent)
    found = similar_sets(docs, percent=percent).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.n_shingles > 0
        else:
            assert (row.component_id, row.n_shingles) == (least[row.doc_id], sizes[row.doc_id])


def test_empty_table(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_prefixes_hold_two_common_shingles():
    for percent in (51, 80, 90, 100):
        for larger in range(2, 60):
            for smaller in range(1, larger + 1):
                shared = -(-percent * (larger + smaller) // (100 + percent))
                if 2 <= shared <= smaller and not shared == smaller == larger:
                    assert prefix_size(larger, percent) >= min(larger, larger - shared + 2)
                    assert prefix_size(smaller, percent) >= min(smaller, smaller - shared + 2)


def test_boundary_is_the_cheapest():
    assert scan_from([]) == 0
    assert scan_from([(10, 1.0, 5.0), (20, 4.0, 5.0), (40, 30.0, 6.0)]) == 20
    assert scan_from([(10, 9.0, 5.0), (20, 9.0, 5.0)]) == 0
    assert scan_from([(20, 1.0, 9.0), (10, 6.0, 5.0)]) == 20
