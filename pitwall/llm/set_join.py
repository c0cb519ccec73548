"""Documents whose shingle sets overlap, found by a size-aware heavy-light join.

Shingles are ordered from rare to frequent. Two sets that are alike enough share
at least two of the first few shingles of each in that order, its prefix, so only
prefixes are indexed. Small sets list all pairs of their prefix shingles and
meet where two list the same pair. Large sets have too many pairs: they scan the
lists of documents under each prefix shingle and count how often they meet
another. The size at which scanning becomes cheaper is taken from the lists'
true lengths. The few lists that are very long, mostly of near copies, are
settled by comparing their members in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.llm.near_dedup import linked_groups, linked_pairs, shingle_set, shingle_sets

COUNTERS = 2**20  # of shingles by hash, to tell frequent ones
LONG_LIST = 64  # documents; longer lists are compared in blocks
_SHARED = 2  # prefix shingles that two linked sets have in common
_PIECE = 2**14


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def prefix_size(n: int, percent: int) -> int:
    """How many of a set's first shingles hold two of those it shares with any linked set."""
    return min(n, n - -(-percent * n // 100) + _SHARED)


def prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The set's first shingles in the order of ``frequency`` (a byte for each counter), then hash."""
    size = prefix_size(len(shingles), percent)
    if size == len(shingles):
        return shingles
    order = (frequency[_counter(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    return shingles[np.argpartition(order, size - 1)[:size]]


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and digest; per task also how often each counter's shingles occur."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            for shingles in sets:
                np.add.at(counts, _counter(shingles), 1)
            yield pd.DataFrame({"row": batch["row"], "n": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "start": None, "counts": None})
        if counts.any():
            starts = range(0, COUNTERS, _PIECE)
            yield pd.DataFrame({"row": None, "n": None, "digest": None, "start": starts, "counts": [counts[k:k + _PIECE] for k in starts]})
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    signed = docs.select(F.col("row").cast("string"), "text").mapInPandas(sign, "row string, n long, digest binary, start int, counts array<long>")
    return signed.withColumn("row", F.col("row").cast("long"))


def _frequencies(signed: DataFrame) -> np.ndarray:
    """The logarithm of each counter's total, as a byte: one megabyte at any size of the corpus."""
    counts = signed.where("start IS NOT NULL").select("start", F.posexplode("counts").alias("place", "hits")).where("hits > 0")
    level = F.least(F.lit(255), 6 * F.log2(1 + F.sum("hits"))).cast("short")
    levels = counts.groupBy((F.col("start") + F.col("place")).alias("counter")).agg(level.alias("level")).toArrow()
    frequency = np.zeros(COUNTERS, np.uint8)
    frequency[levels["counter"].to_numpy()] = levels["level"].to_numpy()
    return frequency


def _prefixes(docs: DataFrame, frequency: np.ndarray, words: int, percent: int) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(frequency)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [prefix(shingle_set(text, words), known.value, percent).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["row"], "prefix": found})
    return docs.mapInPandas(cut, "id long, prefix array<long>")


def scan_from(costs: list[tuple[int, float, float]]) -> int:
    """The set size above which scanning lists is cheaper than listing pairs.

    ``costs`` holds (size, cost of the pairs, cost of the scans) for every class
    of set sizes; all sets up to the returned size list pairs.
    """
    costs = sorted(costs)
    pairs = [0.0, *accumulate(c[1] for c in costs)]
    scans = [0.0, *accumulate(c[2] for c in costs)]
    total = [pairs[k] + scans[-1] - scans[k] for k in range(len(costs) + 1)]
    best = total.index(min(total))
    return costs[best - 1][0] if best else 0


def _boundary(lists: DataFrame) -> int:
    """The boundary for these documents, from their lists' true lengths."""
    size_class = F.pow(F.lit(2.0), F.ceil(4 * F.log2("n")) / 4).cast("long")
    docs = lists.groupBy("id", "n").agg(F.count("*").alias("shared"), F.sum("members").alias("scanned"))
    costs = docs.groupBy(size_class.alias("size")).agg(F.sum(F.col("shared") * (F.col("shared") - 1) / 2), F.sum("scanned").cast("double"))
    return scan_from([tuple(row) for row in costs.collect()])


def _candidates(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that share two prefix shingles and differ little in size."""
    boundary = _boundary(lists)
    small = (lists.where(F.col("n") <= boundary).groupBy("id", "n").agg(F.sort_array(F.collect_list("key")).alias("keys"))
             .select("id", "n", "keys", F.posexplode("keys").alias("place", "one"))
             .select("id", "n", "one", F.explode(F.slice("keys", F.col("place") + 2, F.size("keys"))).alias("two")))
    large = lists.where(F.col("n") > boundary).select("id", "n", "key")

    def alike(x: str, y: str):
        return 100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n")
    met = (small.alias("x").join(small.alias("y"), ["one", "two"]).where((F.col("x.id") > F.col("y.id")) & alike("x", "y"))
           .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    first = (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.id") > F.col("y.id")))
    scanned = (large.alias("x").join(lists.alias("y"), "key").where(first & alike("x", "y"))
               .groupBy(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
               .agg(F.count("*").alias("shared")).where(F.col("shared") >= _SHARED).select("a", "b"))
    return met.union(scanned)


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that do not lie in one group yet."""
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    return (pairs.join(of_a, "a", "left").join(of_b, "b", "left")
            .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))


def _groups(lists: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Connected components of all links between the documents of the lists."""
    long = lists.where(F.col("members") > LONG_LIST).select("id", "n", (F.pmod("key", F.lit(3))).alias("turn"), "key")
    pairs = _candidates(lists.where(F.col("members") <= LONG_LIST), percent).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).union(long.select("id")).distinct()
    sets = shingle_sets(docs.join(wanted, "row", "left_semi").withColumnRenamed("row", "id"), words).checkpoint()
    groups = linked_groups(long, sets, percent)
    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))  # settles most copies with one comparison each
    groups = connected_components(groups.union(linked_pairs(_between(nearest, groups), sets, percent)))
    return connected_components(groups.union(linked_pairs(_between(pairs, groups), sets, percent)))


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by 100 * |intersection| >= percent * |union| of their shingle sets.

    Returns ``doc_id, n_shingles, component_id`` for every input row: the set's
    size and the smallest id reachable by links, itself included. No link is
    missed; ``percent`` is over 50. Null and empty texts have no shingles and are linked with nothing. Ids are
    integers; a repeated row gets the same result each time, and a row with a
    null id is in no group. Equal sets are reduced to one before the join.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    docs = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).alias("text"))
    known = docs.where("row IS NOT NULL")
    signed = _signed(docs, words).checkpoint()
    rows = signed.where("start IS NULL").select("row", "n", "digest")
    firsts = rows.where("n > 0 AND row IS NOT NULL").groupBy("digest").agg(F.min("row").alias("id"), F.first("n").alias("n"))
    keys = (_prefixes(known, _frequencies(signed), words, percent).dropDuplicates(["id"]).join(firsts, "id")
            .select("id", "n", F.explode("prefix").alias("key")).checkpoint())
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    groups = _groups(keys.join(shared, "key").checkpoint(), known, words, percent)
    roots = firsts.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("root"))
    component = F.when(F.col("row").isNotNull(), F.coalesce("root", "row"))
    return (rows.join(roots, "digest", "left")
            .select(F.col("row").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id")))


def corpus_similar_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the corpus whose three-word shingles agree by 90 % or more."""
    return similar_sets(spark.read.parquet(f"{root}/documents.parquet"))
