"""Near words, forms and roots, compared with all pairs."""

import random

from pitwall.llm.spelling_variants import corpus_variants, group_variants, near_words


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _words():
    """Made-up words over a small alphabet, so that many are near, with anagrams and letters beyond ASCII."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abée", k=draw.randint(1, 6))) for _ in range(300)}
    return {w: draw.choice([2, 3, 25, 30, 400, 4000]) for w in sorted(words | {"aaaaaaaaaa", "aaaaaaaaaaa", "x"})}


def test_pairs_forms_and_roots(spark):
    counts = _words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").checkpoint()
    near = {w: {v for v in counts if _one_edit(w, v)} for w in counts}
    pairs = [(r.word, r.near) for r in near_words(words).collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(w, v) for w in near for v in near[w]}
    forms = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= 10 * counts[word]:
                forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word
    expected = {(w, n, forms.get(w), root(w), len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in group_variants(words).collect()} == expected
    assert any(forms.get(form) for form in forms.values())


def test_long_words_and_empty_tables(spark):
    long = "ab" * 50_000
    words = spark.createDataFrame([(long, 50), (long + "c", 2)], "word string, n long").checkpoint()
    assert {(r.word[-1], r.form == long, r.n_near) for r in group_variants(words).collect()} == {("b", False, 1), ("c", True, 1)}
    assert group_variants(words.where("n < 0")).isEmpty()


def test_words_of_texts(spark):
    texts = [("Colours, COLOURS colours9colours",)] * 5 + [("colors Colour's ÉCOLIERS écoliers",), (None,), ("",), ("colors",)]
    docs = spark.createDataFrame(texts, "text string").selectExpr("*", "1 AS run_id", "'x' AS word")
    found = {r.word: (r.n, r.form, r.root) for r in corpus_variants(docs, min_letters=6).collect()}
    assert found == {"colours": (20, None, "colours"), "colors": (2, "colours", "colours")}
