"""Near-duplicate documents: MinHash with tensored banding.

A document is the set of its word shingles. Banded MinHash needs one group of
hashes per table; here the tables share them. Each document gets two small
collections of half keys, and table (i, j) is keyed by left half i with right
half j, so ``halves`` squared tables cost only ``2 * halves`` groups of hashes.
Documents that meet in a table are compared on their full shingle sets: first
with one member, then, where a table still holds several groups, all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 4096
_DRAWS = 3  # orders in which tables pick their leaders
_CELL_SHINGLES = 250_000  # of a block of documents that are compared with each other
_CELL_DOCS = 1250
_RARE = 16  # sets that an element may be in to be counted pair by pair


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    Letters A-Z are lower-cased and words are parted by ASCII white space. A
    shorter text is one shingle; a text without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    shingles = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = (shingles ^ hashes[k:k + len(shingles)]) * _MIX
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def half_keys(shingles: np.ndarray, groups: int, rows: int) -> np.ndarray:
    """``groups`` keys, each made of the minima of ``rows`` hash functions."""
    rng = np.random.default_rng(7)
    masks = rng.integers(0, 2**64, (groups * rows, 1), np.uint64)
    factors = rng.integers(0, 2**63, (groups * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(groups * rows, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        least = np.minimum(least, ((shingles[start:start + _BLOCK] ^ masks) * factors).min(axis=1))
    keys = np.zeros(groups, np.uint64)
    for part in least.reshape(groups, rows).T:
        keys = (keys ^ part) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, words: int, halves: int, rows: int) -> DataFrame:
    """Per document: set size, digest of the whole set, and its half keys."""
    def sign_text(text: str | None) -> tuple:
        shingles = shingle_set(text, words)
        keys = half_keys(shingles, 2 * halves, rows) if len(shingles) else []
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = pd.DataFrame(map(sign_text, batch["text"]), columns=["n", "digest", "halves"])
            yield signed.assign(id=batch["id"])[["id", "n", "digest", "halves"]]
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    signed = docs.select(F.col("id").cast("string"), "text").mapInPandas(sign, "id string, n long, digest binary, halves array<long>")
    return signed.withColumn("id", F.col("id").cast("long"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each of ``docs`` (id, text), whose ids are filled."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 200):  # sets take more room than texts
                part = batch.iloc[k:k + 200]
                yield pd.DataFrame({"id": part["id"], "shingles": [shingle_set(t, words).view(np.int64) for t in part["text"]]})
    return docs.mapInPandas(split, "id long, shingles array<long>")


def _table_rows(signed: DataFrame, halves: int) -> DataFrame:
    """A row per document and table where both half keys occur elsewhere too."""
    half = signed.select("id", "n", F.posexplode("halves").alias("slot", "half"))
    shared = half.groupBy("slot", "half").agg(F.count("*").alias("members")).where("members > 1")
    kept = (half.join(shared, ["slot", "half"], "left_semi").groupBy("id", "n")
            .agg(F.collect_list(F.struct("slot", "half")).alias("shared")))
    left = F.filter("shared", lambda x: x["slot"] < halves)
    right = F.filter("shared", lambda x: x["slot"] >= halves)
    return (kept.select("id", "n", F.explode(left).alias("left"), right.alias("right"))
            .select("id", "n", "left", F.explode("right").alias("right"))
            .select("id", "n", (F.col("left.slot") % _DRAWS).alias("turn"), F.xxhash64("left", "right").alias("key")))


def _candidates(tables: DataFrame, percent: int) -> DataFrame:
    """Pairs of a table's members with its leader.

    Comparing with leaders keeps a table of thousands of near copies linear.
    Tables draw their leaders in several orders, so that few documents are
    left to ``_rest_links``.
    """
    leaders = (tables.groupBy("key").agg(F.min(F.struct(F.xxhash64("id", "turn"), "id", "n")).alias("leader"), F.count("*").alias("members"))
               .where("members > 1").select("key", "leader"))
    return (tables.join(leaders, "key")
            .where((F.col("id") != F.col("leader.id"))
                   & (100 * F.least("n", "leader.n") >= percent * F.greatest("n", "leader.n")))
            .select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct())


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes")))
    return both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _unsettled(tables: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents of the tables that hold several groups and pairs never compared.

    They are gathered by ``pivot``, a member that many tables have in common,
    so two documents that share such a table share a pivot, mostly just one.
    """
    labelled = (tables.join(groups.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    mixed = (labelled.groupBy("key")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
                  F.min_by("id", F.xxhash64("id")).alias("pivot"))
             .where("low < high AND members > 2").select("key", "pivot"))
    return labelled.join(mixed, "key").select("pivot", "id", "n", "component").distinct()


def _cells(unsettled: DataFrame) -> DataFrame:
    """Each pivot's documents dealt to cells of bounded size, where all pairs of different groups meet.

    The largest group of a pivot is dealt to blocks of its own. Its blocks do
    not meet each other, so many near copies and a few others stay linear.
    """
    weight = F.col("n") + _CELL_SHINGLES // _CELL_DOCS
    sizes = unsettled.groupBy("pivot", "component").agg(F.sum(weight).alias("size"))
    plan = (sizes.groupBy("pivot").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"))
            .select("pivot", F.col("main.component").alias("main"),
                    F.ceil(F.col("main.size") / _CELL_SHINGLES).cast("int").alias("mains"),
                    F.ceil((F.col("size") - F.col("main.size")) / _CELL_SHINGLES).cast("int").alias("others")))

    def numbers(count: Column) -> Column:
        return F.sequence(F.lit(0), count - 1)
    block = F.pmod(F.xxhash64("id"), F.when(F.col("component") == F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    with_others = F.transform(numbers(F.col("others")), lambda k: F.struct(F.least(k, "block").alias("x"), F.greatest(k, "block").alias("y")))
    cells = (F.when(F.col("component") == F.col("main"),
                    F.transform(numbers(F.col("others")), lambda k: F.struct(k.alias("x"), (-1 - F.col("block")).alias("y"))))
             .otherwise(F.concat(F.transform(numbers(F.col("mains")), lambda k: F.struct(F.col("block").alias("x"), (-1 - k).alias("y"))),
                                 F.filter(with_others, lambda c: c["x"] < c["y"]))))
    return (unsettled.join(plan, "pivot").withColumn("block", block)
            .select("pivot", "id", "component", F.explode(cells).alias("cell")).select("pivot", "cell.x", "cell.y", "id", "component"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share, above the diagonal."""
    docs = len(sets)
    owner = np.repeat(np.arange(docs), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((docs, docs), np.int64)
    rare = times[column] <= _RARE
    some, own = column[rare], owner[rare]
    for step in range(1, _RARE):  # elements of few sets: pair their owners
        same = np.flatnonzero(some[step:] == some[:-step])
        np.add.at(counts, (own[same], own[same + step]), 1)
    often = np.flatnonzero(times > _RARE)
    for start in range(0, len(often), _BLOCK):  # elements of many: multiply matrices
        part = often[start:start + _BLOCK]
        low, high = np.searchsorted(column, [part[0], part[-1] + 1])
        inside = np.flatnonzero(times[column[low:high]] > _RARE) + low
        has = np.zeros((docs, len(part)), np.float32)
        has[owner[inside], np.searchsorted(part, column[inside])] = 1
        counts += (has @ has.T).astype(np.int64)
    return np.triu(counts, 1)


def _spanning(links: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as connect the same nodes."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node
    kept = []
    for a, b in links.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return kept


def _rest_links(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups, from all pairs of each cell's full sets."""
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        group, size = cell["component"].to_numpy(), cell["shingles"].map(len).to_numpy()
        shared = shared_counts(list(cell["shingles"]))
        x, y = np.nonzero(shared)
        shared = shared[x, y]
        linked = (100 * shared >= percent * (size[x] + size[y] - shared)) & (group[x] != group[y])
        between = np.unique(np.column_stack([group[x[linked]], group[y[linked]]]), axis=0)
        return pd.DataFrame(_spanning(between), columns=["a", "b"], dtype=np.int64)
    return _cells(unsettled).join(sets, "id").groupBy("pivot", "x", "y").applyInPandas(compare, "a long, b long")


def linked_groups(tables: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Connected components of all links between documents that share a table."""
    groups = connected_components(linked_pairs(_candidates(tables, percent), sets, percent))
    unsettled = _unsettled(tables, groups).checkpoint()
    return connected_components(groups.union(_rest_links(unsettled, sets, percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, halves: int = 10, rows: int = 2) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Two documents are linked if 100 * |intersection| >= percent * |union| of
    their full shingle sets; groups are the connected components of the links.
    Returns ``doc_id, n_shingles, component_id, kept`` for every input row:
    the set's size, the smallest id of the group, and whether the row is it.

    With the default tables a pair at exactly 80 % meets with probability
    0.9999, and more surely above. Ids are unique integers; a repeated row
    gets the same result each time. Null and empty texts have no shingles and
    are linked with nothing; a row with a null id is kept, in no group. Equal
    sets are reduced to one before anything is compared.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, words, halves, rows).checkpoint()
    firsts = (signed.where("n > 0 AND id IS NOT NULL").groupBy("digest")
              .agg(F.min("id").alias("first"), F.min_by("n", "id").alias("n"), F.min_by("halves", "id").alias("halves")))
    tables = _table_rows(firsts.withColumnRenamed("first", "id"), halves).checkpoint()
    sets = shingle_sets(docs.join(tables.select("id").distinct(), "id", "left_semi"), words).checkpoint()
    groups = linked_groups(tables, sets, percent)
    roots = (firsts.select("digest", "first").join(groups, F.col("first") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "first").alias("root")))
    component = F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("id"))
    return (signed.select("id", "n", "digest").join(roots, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group."""
    found = near_duplicates(docs, id_col, text_col, **options)
    spare = found.where("NOT kept").select(F.col("doc_id").alias("_spare_id"))
    return docs.join(spare, docs[id_col] == spare["_spare_id"], "left_anti")


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the corpus on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4)
