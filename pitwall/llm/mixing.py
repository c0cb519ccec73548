"""Mixing sources to target weights by the cube method.

Each source should give a certain number of words. Where that is not a whole
multiple of what it has, some of its documents are taken once more than the
others. The cube method picks them at random, but so that the totals of words
and of documents stay what they should be: it moves the chances of three
documents at a time along the one line that changes neither total, until a
chance reaches 0 or 1. Only two documents of a block stay open; they go on to
the next level. The last few of a source are the landing problem: of all ways
to round them, the one that misses the totals least is taken.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000
_LANDING_ROWS = 10  # kept out of the last flight, so that rounding has something to choose from
_ROUND = 1e-9


def target_sizes(sizes: dict, weights: dict, share: float = 1.0, most: float = 3.0) -> dict:
    """Words wanted of each source: ``share`` of all, by weight, at most ``most`` times its size.

    What a source at its limit cannot give is shared among the others by
    weight, until none is above its limit.
    """
    left = share * sum(sizes.values())
    limits = {s: most * size for s, size in sizes.items()}
    targets: dict = {}
    free = set(sizes)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if weight and left * weights[s] / weight > limits[s]}
        if not full:
            return targets | {s: left * weights[s] / weight if weight else 0.0 for s in free}
        targets |= {s: limits[s] for s in full}
        left -= sum(limits[s] for s in full)
        free -= full
    return targets


def cycled_weights(sources: Sequence, weights: Sequence[float]) -> dict:
    """Weights given in turn to the sources, sorted by code point with null last."""
    ordered = sorted(sources, key=lambda s: (s is None, (s or "").encode("utf-8")))
    return dict(zip(ordered, itertools.cycle(weights)))


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances after the moves: all 0 or 1 but for two, with the same sum and the same sum of words."""
    size, chance, draws = sizes.tolist(), chances.tolist(), rng.random(len(sizes)).tolist()
    still_open: list[int] = []
    for k in range(len(size)):
        if not _ROUND < chance[k] < 1 - _ROUND:
            continue
        still_open.append(k)
        if len(still_open) < 3:
            continue
        a, b, c = still_open
        line = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(line):
            line = (1, -1, 0)
        ahead = min((1 - chance[i]) / u if u > 0 else -chance[i] / u for i, u in zip(still_open, line) if u)
        back = min(chance[i] / u if u > 0 else (chance[i] - 1) / u for i, u in zip(still_open, line) if u)
        step = ahead if draws[k] * (ahead + back) < back else -back
        for i, u in zip(still_open, line):
            chance[i] += step * u
        still_open = [i for i in still_open if _ROUND < chance[i] < 1 - _ROUND]
    return np.array(chance)


def landing(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the few open chances so that words and documents miss their totals least."""
    still_open = np.flatnonzero((chances > _ROUND) & (chances < 1 - _ROUND))
    choices = np.arange(2 ** len(still_open))[:, None] >> np.arange(len(still_open)) & 1
    missed = choices - chances[still_open]
    chances = chances.round()
    chances[still_open] = choices[np.argmin(np.abs(missed @ sizes[still_open]) + np.abs(missed.sum(axis=1)))]
    return chances


def _flight_and_landing(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """All chances moved to 0 or 1; documents of all sizes wait for the landing."""
    waiting = np.zeros(len(sizes), bool)
    waiting[np.linspace(0, len(sizes) - 1, _LANDING_ROWS).astype(int)] = True
    chances = chances.copy()
    chances[~waiting] = flight(sizes[~waiting], chances[~waiting], rng)
    return landing(sizes, chances)


def _settle(rows: DataFrame, level: int) -> DataFrame:
    """One level: each block of a source moved, and a source of one block landed."""
    def move(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "id"], ascending=False, kind="stable")
        rng = np.random.default_rng(zlib.crc32(f"{level} {key[1]} {key[0]}".encode("utf-8", "replace")))
        finish = _flight_and_landing if block["blocks"].iloc[0] == 1 else flight
        chances = finish(block["size"].to_numpy(np.float64), block["chance"].to_numpy(np.float64), rng)
        return block.assign(chance=chances)[["id", "known", "source", "size", "chance"]]

    return (rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(level)), "blocks"))
            .groupBy("source", "block").applyInPandas(move, "id long, known boolean, source string, size long, chance double"))


def _with_source(rows: DataFrame, schema: str, values: dict) -> DataFrame:
    """``rows`` with columns that depend on the source; the caller holds one entry for each."""
    table = rows.sparkSession.createDataFrame([(s, *v) for s, v in values.items()], f"_name string, {schema}")
    return rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", share: float = 1.0, most: float = 3.0) -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size, target, copies``.

    A size is a text's number of words parted by ASCII white space; null texts
    have none. Sources are sorted by code point, null last, and get
    ``weights`` in turn; see ``target_sizes`` for their targets. Reruns agree.
    Every row is answered, repeated rows one by one; ids only order the rows
    and settle ties. One row per source reaches the caller: a source is an
    entry of the mix, not of the data.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    own_id = F.col(id_col).cast("long")  # a null beside it would turn long ids into floats in pandas
    rows = docs.select(F.coalesce(own_id, F.lit(0)).alias("id"), own_id.isNotNull().alias("known"), F.col(source_col).alias("source"), words.alias("size")).checkpoint()
    totals = {r.source: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    targets = target_sizes(sizes, cycled_weights(list(sizes), weights), share, most)
    times = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in sizes}
    whole = {s: int(t + _ROUND) for s, t in times.items()}

    waiting = _with_source(rows, "chance double", {s: (max(0.0, times[s] - whole[s]),) for s in sizes})
    counts, settled, level = {s: r["docs"] for s, r in totals.items()}, [], 0
    while True:
        blocks = {s: -(-n // BLOCK_ROWS) for s, n in counts.items()}
        moved = _settle(_with_source(waiting, "blocks int", {s: (n,) for s, n in blocks.items()}), level).checkpoint()
        fractional = F.col("chance").between(_ROUND, 1 - _ROUND)
        settled.append(moved.where(~fractional))
        if max(blocks.values(), default=1) == 1:
            break
        waiting, counts, level = moved.where(fractional), {s: 2 * n for s, n in blocks.items()}, level + 1
    plan = {s: (sizes[s], float(targets[s]), whole[s]) for s in sizes}
    decided = _with_source(reduce(DataFrame.union, settled), "source_size long, target double, whole int", plan)
    return decided.select(F.when(F.col("known"), F.col("id")).alias("doc_id"), "source", "size", "source_size", "target",
                          (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
