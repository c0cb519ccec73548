"""Toxic documents, also where insults are disguised.

Disguised words (1d10t, s t u p i d, looooser) are treated as plain words sent
through a noisy channel. Each character of a suspicious string may stand for
itself, for a letter it imitates, or for nothing; the Viterbi algorithm finds
the reading that a character language model of the corpus likes best. The
restored text is then scored by words and word beginnings learned from labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.near_dedup import drop_near_duplicates

# Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t"}
_CLASSES = 28  # no letter, a to z, any other letter
_TRIPLES = _CLASSES**3
_SUSPICIOUS = re.compile(
    r"(?<![^\W_])(?:[a-z0-9@$!|+][ .*_-]){3,}[a-z0-9@$!|+](?![^\W_])"     # letters set apart
    r"|(?<![a-z0-9@$!|+])(?:"
    r"[a-z]*+[0-9@$!|+]++[a-z][a-z0-9@$!|+]*+"                            # lookalikes before a letter
    r"|[a-z]*([a-z])\1\1[a-z]*+)", re.ASCII)                              # a letter three times and more
_HELD_TERMS = 100_000  # that a task counts before it passes them on
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(5, 9)  # letters of a word that can be a term, so that forms of one word count together
_CHANNEL = {"same": 0.0, "lookalike": -1.0, "kept": -8.0, "dropped": -1.0}  # log chances of what a character does


def _class_table() -> np.ndarray:
    table = np.array([_CLASSES - 1 if chr(k).isalpha() else 0 for k in range(0x3000)], np.int64)
    table[ord("a"):ord("z") + 1] = range(1, 27)
    return table


def letter_triples(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letter classes follow each other, over all of every text.

    Each task sends its counts, at most 28 cubed rows, and as many arrive.
    """
    table = _class_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_TRIPLES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
                classes = table[np.minimum(codes, len(table) - 1)]
                total += np.bincount((classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:], minlength=_TRIPLES)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "times": total[seen]})

    counts = np.zeros(_TRIPLES, np.int64)
    found = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text")).mapInPandas(count, "triple int, times long")
    for triple, times in found.groupBy("triple").agg(F.sum("times")).collect():
        counts[triple] = times
    return counts


class Restorer:
    """Viterbi decoder over the character lattices of suspicious strings."""

    def __init__(self, triples: np.ndarray) -> None:
        counts = triples.reshape(_CLASSES, _CLASSES, _CLASSES) + 0.5
        self.model = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
        self.decode = lru_cache(maxsize=50_000)(self._decode)

    def restore(self, text: str) -> str:
        """The text in lower case with its disguised words read plainly."""
        return _SUSPICIOUS.sub(lambda m: self.decode(m.group()), text.lower())

    @staticmethod
    def _readings(string: str, k: int, apart: bool) -> list[tuple[str, float]]:
        """What the character at ``k`` may stand for, with the channel's log chances."""
        char = string[k]
        if char.isalpha():
            found = [(char, _CHANNEL["same"])]
            if k and string[k - 1] == char:
                found.append(("", _CHANNEL["dropped"]))
            return found
        if apart and char in " .*_-":
            return [("", _CHANNEL["same"])]
        found = [(letter, _CHANNEL["lookalike"]) for letter in LOOKALIKES.get(char, "")]
        return [*found, (char, _CHANNEL["kept"])]

    def _decode(self, string: str) -> str:
        apart = len(string) > 2 and string[1] in " .*_-"
        paths = {(0, 0): (0.0, None)}  # the best reading for each last two letter classes, as a chain of characters
        for k in range(len(string)):
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (x, y), (score, read) in paths.items():
                for char, chance in self._readings(string, k, apart):
                    z = ord(char) - 96 if "a" <= char <= "z" else 0
                    state = (y, z) if char else (x, y)
                    total = score + chance + (self.model[x][y][z] if char else 0.0)
                    if state not in following or total > following[state][0]:
                        following[state] = (total, (read, char) if char else read)
            paths = following
        last, found = max(paths, key=lambda state: paths[state][0] + self.model[state[0]][state[1]][0]), []
        read = paths[last][1]
        while read:
            read, char = read
            found.append(char)
        return "".join(reversed(found))


def _forms(word: str) -> list[str]:
    """The terms that a word can count for: itself, and its beginnings with a hyphen."""
    return [word, *[word[:k] + "-" for k in _BEGINNINGS if k < len(word)]]


def features(restored: str) -> set[str]:
    """All terms that a text's distinct words count for."""
    return {term for word in set(_WORD.findall(restored)) for term in _forms(word)}


def toxicity(restored: str, terms: dict[str, float]) -> float:
    """The mean weight of the two most toxic distinct words, each by itself or a beginning of it.

    Two words keep one chance likeness from deciding.
    """
    weights = (max(terms.get(term, 0.0) for term in _forms(w)) for w in set(_WORD.findall(restored)))
    return sum(nlargest(2, weights)) / 2


def learn_terms(docs: DataFrame, labels: DataFrame, triples: np.ndarray, sample_rows: int = 20_000,
                certainty: float = 3.3, toxic_share: float = 0.8) -> dict[str, float]:
    """Terms that mark toxic texts, with a low estimate of how often they do.

    ``labels`` says for a ``doc_id`` whether it is ``toxic`` (0 or 1). The
    estimate is the lower end of a Wilson interval of ``certainty`` standard
    deviations, so a term needs several texts to count; one that is toxic in
    less than ``toxic_share`` of its texts is none. Near copies, found by their
    full shingle sets, count as one: a family of them would make every rare
    word of a toxic text look toxic.
    About ``sample_rows`` labels, drawn by hash, are used, which also bounds
    what is broadcast and the number of terms.
    """
    labels = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("_labelled"), "toxic")
    percent = 100 * sample_rows / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < 10_000 * percent)
    labelled = (docs.where("text IS NOT NULL").join(F.broadcast(drawn), F.col("doc_id") == F.col("_labelled"))
                .groupBy("doc_id", "text").agg(F.min("toxic").alias("toxic")).checkpoint())
    texts = drop_near_duplicates(labelled).select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, seen, toxic = Restorer(triples), Counter(), Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"term": list(seen), "docs": list(seen.values()), "toxic": [toxic[t] for t in seen]})
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                found = features(restorer.restore(text))
                seen.update(found)
                if label:
                    toxic.update(found)
                if len(seen) > _HELD_TERMS:
                    yield counted()
                    seen.clear()
                    toxic.clear()
        yield counted()

    n, share, z2 = F.col("docs"), F.col("toxic") / F.col("docs"), certainty**2
    low = (share + z2 / (2 * n) - certainty * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    terms = (texts.mapInPandas(count, "term string, docs long, toxic long").groupBy("term")
             .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where((F.col("toxic") > 1) & (share >= toxic_share))
             .select("term", low.alias("weight")).where("weight > 0.2"))
    return {row.term: row.weight for row in terms.collect()}


def toxicity_score(spark: SparkSession, text: Column, triples: np.ndarray, terms: dict[str, float]) -> Column:
    """A text's toxicity from 0 to 1; null and empty texts and those without a known term score 0."""
    shared = spark.sparkContext.broadcast((triples, terms))  # bounded by the alphabet and the sample of labels

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer, weights = Restorer(shared.value[0]), shared.value[1]
        for texts in batches:
            yield pd.Series([toxicity(restorer.restore(t), weights) if t else 0.0 for t in texts], dtype=float)
    return score(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept apart to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, float]]:
    """The character model of ``docs`` and the terms of their labels, without held-out ones."""
    triples = letter_triples(docs)
    return triples, learn_terms(docs, labels.where(~held_out(F.col("doc_id"))), triples)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``limit`` or more."""
    return docs.where(toxicity_score(docs.sparkSession, F.col("text"), *fit(docs, labels)) < limit)


def corpus_toxicity(spark: SparkSession, root: str, limit: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    score = toxicity_score(spark, F.col("text"), *fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= limit).cast("int")))
