"""Words that differ by one letter from a much more frequent word.

A word's letters are a binary vector: one place for every letter and how many
times it has occurred before. One inserted, deleted or replaced letter changes
at most two places. So when the places are dealt to a few parts, two near words
agree on all but two of them, and a hash of every choice of the remaining parts
is a signature that they must share exactly. Signatures also hold the half of
the word that the edit left alone. Words that share one are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4
_SAME, _SHORTER, _LONGER = 0, 1, 2  # which side of an edit a signature stands for
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _part_sums(words: list[str], parts: int) -> np.ndarray:
    """For each word and part, the sum of the hashes of the places that the word's letters fill there."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letters = letters[np.lexsort((letters, owner))]
    run_start = np.r_[True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])]
    position = np.arange(len(letters))
    before = position - np.maximum.accumulate(np.where(run_start, position, 0))
    places = _mixed((letters * 2**20 + before).astype(np.uint64))
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (owner, (_mixed(places) % np.uint64(parts)).astype(np.int64)), places)
    return sums


def signatures(words: list[str], parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each word, one row a word, and what each column stands for.

    Words of one length that differ in one letter share a ``_SAME`` signature; a
    word shares a ``_SHORTER`` one with the ``_LONGER`` of a word with one more letter.
    """
    sums = _part_sums(words, parts)
    lengths = np.array([len(w) for w in words])
    found, roles = [], []

    def add(role: int, kept: np.ndarray, name: int, length: np.ndarray, half: list[str]) -> None:
        text = np.fromiter(map(xxhash.xxh64_intdigest, half), np.uint64, len(words))
        found.append(_mixed(_mixed(kept + np.uint64(name)) ^ _mixed(text + length.astype(np.uint64))))
        roles.append(role)
    for role, length in ((_SAME, lengths), (_SHORTER, lengths), (_LONGER, lengths - 1)):
        cut = length // 2
        skip = 1 if role == _LONGER else 0
        halves = ([w[:k] for w, k in zip(words, cut)], [w[k + skip:] for w, k in zip(words, cut)])
        for changed in combinations(range(parts), 2 if role == _SAME else 1):
            kept = sums.sum(axis=1) - sums[:, changed].sum(axis=1)
            for side, half in enumerate(halves):
                add(role, kept, sum(2 << k for k in changed) + side + (role == _SAME) * 1024, length, half)
    return np.column_stack(found).view(np.int64), np.array(roles)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one letter, both ways round: word, near, near_n.

    Words are distinct and not null. Pairs are joined on their signatures, so
    the work follows the number of similar words, and a signature that very many
    share is an ordinary skewed join key.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, roles = signatures(list(batch["word"]), parts)
                yield pd.DataFrame({"word": np.repeat(batch["word"].to_numpy(), len(roles)), "n": np.repeat(batch["n"].to_numpy(), len(roles)),
                                    "role": np.tile(roles, len(batch)), "signature": found.ravel()})
    signed = words.select("word", "n").mapInPandas(sign, "word string, n long, role int, signature long")
    signed = signed.repartition("signature")
    x, y = signed.alias("x"), signed.alias("y")
    sides = (((F.col("x.role") == _SAME) & (F.col("y.role") == _SAME) & (F.col("x.word") < F.col("y.word")))
             | ((F.col("x.role") == _SHORTER) & (F.col("y.role") == _LONGER)))
    pairs = x.join(y, "signature").where(sides & (F.levenshtein("x.word", "y.word", 1) == 1))
    both = F.array(F.struct(F.col("x.word").alias("word"), F.col("y.word").alias("near"), F.col("y.n").alias("near_n")),
                   F.struct(F.col("y.word").alias("word"), F.col("x.word").alias("near"), F.col("x.n").alias("near_n")))
    return pairs.select(F.inline(both)).repartition("word").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to: word, root.

    Every form is at least ten times as frequent as its word, so chains have a
    few links, and each pass halves them.
    """
    paths = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        paths = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return paths


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each of ``words`` (word, n) with the frequent word it is a variant of.

    ``form`` is the most frequent near word (of several the first in code-point
    order) if it occurs at least ``times`` as often, else null; ``root`` is where
    following forms ends, the word itself if it has none. ``n_near`` counts near
    words and ``form_n`` is the form's own count. An empty table gives no rows.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint())
    roots = _follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def lower_ascii(text: Column) -> Column:
    """The text with A to Z, and no other letters, in lower case."""
    return F.translate(text, UPPER, LOWER)


def letter_runs(docs: DataFrame, min_letters: int, text_col: str = "text") -> DataFrame:
    """Every unbroken run of at least ``min_letters`` letters of each text, as ``run``; a null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("*", F.explode(runs).alias("run")).withColumn("run", lower_ascii(F.col("run")))


def count_words(runs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """How often each ``run`` of letters occurs: word, n; shorter and rarer ones are left out."""
    return (runs.where(F.length("run") >= min_letters).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def corpus_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text)."""
    words = count_words(letter_runs(docs, min_letters), min_letters, min_count).checkpoint()
    return group_variants(words, times)
