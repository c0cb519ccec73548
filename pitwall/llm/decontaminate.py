"""Benchmark passages in training documents, found by winnowing.

Of every run of consecutive k-grams only the one with the smallest hash is
kept as a fingerprint. Two texts that share ``window`` words share a
fingerprint, so a join of fingerprints finds every document worth a closer
look. There the exact windows of the benchmark are matched and extended to the
words they cover. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Words of digits, letters a-z (A-Z lower-cased) and all non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _starts(words: Column, width: int) -> Column:
    """The words at which a run of ``width`` words begins."""
    return F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))


def _gram_hashes(words: Column, width: int) -> Column:
    return F.transform(_starts(words, width), lambda _, i: F.xxhash64(F.slice(words, i + 1, width)))


def _fingerprints(texts: DataFrame, window: int, gram: int, short: list[int]) -> DataFrame:
    """``texts`` (id, words) with the distinct fingerprints of each.

    Runs of ``window - gram + 1`` grams span ``window`` words. Grams of the
    ``short`` lengths are all kept: they stand for whole benchmark items.
    """
    span = window - gram + 1
    hashed = texts.withColumn("grams", _gram_hashes(F.col("words"), gram))
    least = F.transform(_starts(F.col("grams"), span), lambda _, i: F.array_min(F.slice("grams", i + 1, span)))
    whole = [_gram_hashes(F.col("words"), n) for n in short]
    return hashed.withColumn("prints", F.array_distinct(F.concat(least, *whole))).drop("grams")


def _windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``id, start, width, key, check``: every run of each width, by two hashes of its words."""
    words = F.col("words")

    def runs(width: int) -> Column:
        return F.transform(_starts(words, width), lambda _, i: F.struct(
            i.alias("start"), F.lit(width).alias("width"), F.xxhash64(F.slice(words, i + 1, width)).alias("key"),
            F.xxhash64(F.lit(width), F.slice(words, i + 1, width)).alias("check")))
    return texts.select("id", F.inline(F.concat(*map(runs, widths))))


def _words_hit(runs: Column) -> Column:
    """How many words sorted runs (start, width) cover together."""
    return F.aggregate(
        F.transform(runs, lambda r: F.struct(r["start"].cast("long").alias("start"), (r["start"] + r["width"]).cast("long").alias("end"))),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("words")),
        lambda seen, r: F.struct(
            F.greatest(seen["reach"], r["end"]).alias("reach"),
            (seen["words"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(seen["reach"], r["start"]))).alias("words")),
        lambda seen: seen["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10, gram: int = 5) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item. Returns ``doc_id, n_words, n_hit, items`` for every row: its words,
    those inside any occurrence of a window, and the ids, as sorted strings, of
    the items whose windows occur. Null and empty texts have no words and no
    hits; items without words or id match nothing. Ids are unique; repeated
    rows come back once. Words match in any case of A-Z.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = (benchmark.select(F.col(item_id_col).alias("id"), normal_words(F.col(item_text_col)).alias("words"))
             .where("id IS NOT NULL AND size(words) > 0"))
    lengths = items.select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct().collect()  # window of them at most
    short = sorted(row.n for row in lengths if row.n < window)

    def whole_short(texts: DataFrame) -> DataFrame:
        return texts.where(F.size("words") < window).select(F.xxhash64("words").alias("print"))

    known = (_fingerprints(items, window, gram, []).select(F.explode("prints").alias("print"))
             .union(whole_short(items)).distinct().withColumn("known", F.lit(True)))
    worded = docs.select("id", normal_words(F.col("text")).alias("words"))
    profile = (_fingerprints(worded, window, gram, short)
               .select("id", F.size("words").cast("long").alias("n_words"), F.explode_outer("prints").alias("print"))
               .join(known, "print", "left").groupBy("id")
               .agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("suspect")).checkpoint())

    item_windows = (_windows(items.where(F.size("words") >= window), [window]).select("id", "key", "check")
                    .union(items.where(F.size("words") < window)
                           .select("id", F.xxhash64("words"), F.xxhash64(F.size("words"), "words"))).distinct())
    suspects = docs.join(profile.where("suspect").select("id"), "id", "left_semi")
    found = (_windows(suspects.select("id", normal_words(F.col("text")).alias("words")), [window, *short])
             .join(item_windows.select("key", "check").distinct(), ["key", "check"]).checkpoint())
    hits = found.groupBy("id").agg(_words_hit(F.sort_array(F.collect_set(F.struct("start", "width")))).alias("n_hit"))
    matched = (found.select("id", "key", "check").distinct()
               .join(item_windows.withColumnRenamed("id", "item"), ["key", "check"])
               .groupBy("id").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (profile.select("id", "n_words").join(hits, "id", "left").join(matched, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold any benchmark window."""
    found = contamination(docs, benchmark, id_col, **options).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"))
    return docs.join(found, docs[id_col] == found["_hit_id"], "left_anti")


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
