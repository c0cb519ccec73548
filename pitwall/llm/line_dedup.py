"""Lines that many documents share, found with two Bloom filters.

One filter holds the lines seen at least once, the other those seen at least
twice. Most lines of a corpus are unique and never leave their task: only the
lines that the second filter suspects are shuffled, as digests, for an exact
count of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WHITE = b" \t\n\v\f\r"
_SEGMENT = 1 << 16  # bits of a filter that travel as one row
_HELD_LINES = 1 << 18  # distinct lines that a task holds before it passes them on
_LINE_BITS = 4  # of a filter for each line of the corpus; then under 1 % of unique lines look repeated


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest of each line's key, None for keys of fewer code points than ``min_chars``.

    The key is the line without white space at its ends and with A-Z in lower
    case; on UTF-8 bytes both concern ASCII alone.
    """
    keys = [line.strip(_WHITE) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars) else None
            for k in keys]


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The two filter positions of each digest, one column for each."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) % np.uint64(bits)


def _by_segment(digests: set[bytes], bits: int) -> dict[int, bytes]:
    """For each segment with bits of these digests, where they are set, as sorted 16-bit numbers."""
    at = np.unique(_positions(list(digests), bits)).astype(np.int64)
    segments = np.split(at, np.flatnonzero(np.diff(at // _SEGMENT)) + 1) if len(at) else []
    return {int(part[0]) // _SEGMENT: (part % _SEGMENT).astype(np.uint16).tobytes() for part in segments}


def _filter_parts(docs: DataFrame, bits: int, min_chars: int) -> DataFrame:
    """What each task adds to the two filters, as the bits set in their segments.

    A task passes on what it has seen after every ``_HELD_LINES`` lines, so it
    never holds a whole filter.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: set[bytes] = set()
        twice: set[bytes] = set()

        def seen() -> pd.DataFrame:
            one, two = _by_segment(once, bits), _by_segment(twice, bits)
            return pd.DataFrame({"segment": list(one), "once": list(one.values()), "twice": [two.get(k, b"") for k in one]})
        for batch in batches:
            for text in batch["text"]:
                found = {d for d in _digests(text, min_chars) if d}
                twice |= once & found
                once |= found
                if len(once) > _HELD_LINES:
                    yield seen()
                    once.clear()
                    twice.clear()
        yield seen()
    return docs.mapInPandas(build, "segment int, once binary, twice binary")


def _merge_parts(parts: DataFrame) -> DataFrame:
    """The whole corpus's second filter: bits set twice in one task or once in two.

    Rows arrive sorted by segment and are merged one by one, so a task holds
    one segment however many tasks the filters come from.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, once, twice = None, None, None
        for batch in batches:
            for segment, one, two in batch.itertuples(index=False):
                if segment != now:
                    if now is not None:
                        yield pd.DataFrame({"segment": [now], "twice": [np.packbits(twice).tobytes()]})
                    now, once, twice = segment, np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
                at = np.frombuffer(one, np.uint16)
                twice[at[once[at]]] = True
                twice[np.frombuffer(two, np.uint16)] = True
                once[at] = True
        if now is not None:
            yield pd.DataFrame({"segment": [now], "twice": [np.packbits(twice).tobytes()]})
    return (parts.repartition("segment").sortWithinPartitions("segment")
            .mapInPandas(merge, "segment int, twice binary"))


def _long_lines(text: str, digests: list[bytes | None], long_words: int) -> set[bytes]:
    """The digests of lines of more than ``long_words`` words parted by ASCII white space."""
    lines = text.encode("utf-8", "replace").split(b"\n")
    return {d for line, d in zip(lines, digests, strict=True) if d and len(line.split()) > long_words}


def _suspects(docs: DataFrame, twice: np.ndarray, min_chars: int, long_words: int | None) -> DataFrame:
    """A row for each document and distinct line that the second filter holds, and whether the line is long."""
    shared = docs.sparkSession.sparkContext.broadcast(twice)
    bits = len(twice) * 8

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = shared.value
        for batch in batches:
            ids, keys, long = [], [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                digests = _digests(text, min_chars)
                found = list({d for d in digests if d})
                if found:
                    at = _positions(found, bits)
                    held = (packed[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
                    keys += [d for d, yes in zip(found, held.all(axis=1), strict=True) if yes]
                    if len(keys) > len(ids):
                        of_many_words = set() if long_words is None else _long_lines(text, digests, long_words)
                        long += [d in of_many_words for d in keys[len(ids):]]
                        ids += [doc] * (len(keys) - len(ids))
            yield pd.DataFrame({"id": ids, "line": keys, "long": long})
    return docs.mapInPandas(suspect, "id long, line binary, long boolean")


def _filter_size(docs: DataFrame, max_bits: int) -> int:
    """The power of two that gives every line of ``docs`` its bits, from one segment to ``max_bits``."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    return min(max_bits, max(_SEGMENT, 1 << (_LINE_BITS * lines - 1).bit_length()))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 2,
                   min_chars: int = 1, keep_first: bool = True, max_filter_bits: int = 1 << 31,
                   long_words: int | None = None) -> DataFrame:
    """The lines that each document should lose: ``doc_id, lines`` (digests of their keys).

    A line counts once for each document, and is repeated if at least
    ``min_docs`` documents have it, a line of more than ``long_words`` words
    if two have it: so long a passage is no chance. With ``keep_first`` the
    document with the smallest id keeps it.

    The filters grow with the number of lines. The second is broadcast, so
    ``max_filter_bits`` (a power of two from 2**16) bounds it; 2**31 bits take
    256 MB and suit 500 million lines. An overfull filter suspects more lines
    and so shuffles more digests, but every suspect is counted exactly, so the
    result never changes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    filter_bits = _filter_size(docs, max_filter_bits)
    twice = np.zeros((filter_bits // _SEGMENT, _SEGMENT // 8), np.uint8)
    for segment, packed in _merge_parts(_filter_parts(docs, filter_bits, min_chars)).toLocalIterator():
        twice[segment] = np.frombuffer(packed, np.uint8)
    suspects = _suspects(docs, twice.ravel(), min_chars, long_words).checkpoint()
    counts = (suspects.groupBy("line").agg(F.count("*").alias("docs"), F.min("id").alias("first"), F.max("long").alias("long"))
              .where(F.col("docs") >= F.when(F.col("long"), min(2, min_docs)).otherwise(min_docs)).select("line", "first"))
    found = suspects.join(counts, "line")
    if keep_first:
        found = found.where("id != first")
    return found.groupBy("id").agg(F.collect_set("line").alias("lines")).withColumnRenamed("id", "doc_id")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts.

    Adds the columns ``_n_lines`` and ``_n_dropped``; see ``repeated_lines``
    for the options. The lines that stay are joined as they were. A null text
    counts as one empty line and stays null unless that line goes. Ids are
    unique; a row with a null id keeps all its lines.
    """
    min_chars = options.get("min_chars", 1)
    lost = repeated_lines(docs, id_col, text_col, **options).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))

    @F.pandas_udf("text string, lines long, dropped long")
    def clean(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, lines, strict=True):
            whole = (text or "").split("\n")
            kept = whole
            if gone is not None and len(gone):
                gone = set(gone)
                kept = [x for x, d in zip(whole, _digests(text, min_chars), strict=True) if d not in gone]
            rows.append((text if len(kept) == len(whole) else "\n".join(kept), len(whole), len(whole) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "lines", "dropped"])

    joined = docs.join(lost, docs[id_col] == lost["_id"], "left").withColumn("_clean", clean(text_col, "_lines"))
    return joined.withColumns({text_col: F.col("_clean.text"), "_n_lines": F.col("_clean.lines"),
                               "_n_dropped": F.col("_clean.dropped")}).drop("_id", "_lines", "_clean")


def corpus_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that ten or more share."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, min_docs=10, keep_first=False)
    return cleaned.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
