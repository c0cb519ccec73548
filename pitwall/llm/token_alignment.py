"""Which tokens of two tokenizers cover the same text.

No token of either vocabulary crosses from a word into the space after it, so
both encodings and their alignment fall apart there. A word, with the space
before it, is encoded and aligned once and then remembered; of each text only
the words not seen before pass through the tokenizers, together.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.storage import fresh_dir

# One byte-level vocabulary, as ranks and as a tokenizer file, and one of sentence pieces.
RANKS_FILE, BYTES_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 100_000  # words that a task keeps
LONGEST = 50  # characters of a word that is kept; longer ones seldom return
FREQUENT = 200_000  # the most common id pairs, looked up without a shuffle
_SPACE = "▁"  # stands for a space in pieces
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_WORD_END = re.compile(r"(?<=\S)(?= )")
_NOWHERE = re.compile(r"(?!)")
_BLANKS = re.compile(r"\s{100000}")  # a run that overflows the stack of the faster encoder


class Vocabulary:
    """The bytes of each token id, with their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece stands for."""
    byte = _BYTE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace(_SPACE, " ").encode()


class Aligner:
    """Both tokenizers of one folder, and the alignments of words seen so far."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        self.b = Vocabulary([piece_bytes(self.pieces.id_to_piece(k)) for k in range(self.pieces.get_piece_size())])
        crossing = any(b" " in token.lstrip(b" ") for token in self.b.tokens)
        self.cut = _NOWHERE if crossing else _WORD_END
        self.size = max(len(self.a.tokens), len(self.b.tokens))
        # Every id as it stands in groups: within a side, at the end of the first side, at the end of the second.
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(self.size)]
        self.widths = np.array([len(w) for w in self.written], np.int64)
        self.windows: dict[str, tuple[int, int, str, bytes]] = {}

    def encode_bytes(self, text: str) -> list[int]:
        """Byte-level token ids; strings of special tokens count as ordinary text."""
        if len(text) > 100_000 and _BLANKS.search(text):
            slower = Tokenizer.from_file(os.path.join(self.folder, BYTES_FILE))
            slower.encode_special_tokens = True
            return slower.encode(text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text)

    def align_words(self, words: list[str]) -> list[tuple[int, int, str, bytes]] | None:
        """Per word its token counts, its groups as text, each with a semicolon after it, and its linked id pairs.

        A pair has the first id in the upper half of 64 bits. None if the tokenizers do not both keep the words' bytes.
        """
        text = "".join(words)
        whole, a, b = text.encode("utf-8", "replace"), self.encode_bytes(text), self.pieces.encode(text[1:])  # it adds the space
        if self.a.text(a) != whole or self.b.text(b) != whole:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        in_a, in_b = np.zeros(len(whole) + 1, bool), np.zeros(len(whole) + 1, bool)
        in_a[ends_a] = in_b[ends_b] = True
        # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
        ends = np.flatnonzero(in_a | in_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]).tobytes()

        # A group's tokens stand together, those of the first side before those of the second.
        last_a, last_b = in_b[ends_a], in_a[ends_b]
        groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        through_a, through_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + through_b[groups_a]] = a + self.size * last_a
        order[np.arange(len(b)) + through_a[groups_b]] = b + 2 * self.size * last_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))

        word_ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        to_a, to_b, to_link = (np.searchsorted(x, word_ends, "right") for x in (ends_a, ends_b, ends))
        to_group = np.cumsum(self.widths[order])[to_a + to_b - 1]
        from_group, from_link = ([0, *x[:-1].tolist()] for x in (to_group, 8 * to_link))
        return list(zip(np.diff(to_a, prepend=0).tolist(), np.diff(to_b, prepend=0).tolist(),
                        [groups[i:k] for i, k in zip(from_group, to_group.tolist())],
                        [links[i:k] for i, k in zip(from_link, (8 * to_link).tolist())]))

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray] | None:
        """Token counts, groups and linked pairs of a text; None if the tokenizers do not both keep its bytes."""
        if not text:
            return None
        words = self.cut.split(" " + text)
        found = list(map(self.windows.get, words))
        if None in found:
            # White space that ends a text is the last of the unseen words too, so it is still encoded as an end.
            unseen = list(dict.fromkeys(w for w, window in zip(words, found) if window is None))
            aligned = self.align_words(unseen)
            if aligned is None:
                return None
            fresh = dict(zip(unseen, aligned))
            found = [window or fresh[w] for w, window in zip(words, found)]
            kept = [w for w in unseen if len(w) <= LONGEST][:REMEMBERED]
            if len(self.windows) + len(kept) > REMEMBERED:
                self.windows.clear()
            self.windows.update((w, fresh[w]) for w in kept)
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), "".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def _aligner(folder: str) -> Aligner:
    return Aligner(folder)


def _aligned(docs: DataFrame, folder: str) -> DataFrame:
    """Per document its counts, the digest of its groups, and its distinct linked id pairs with how often each occurs."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(folder)
        for batch in batches:
            for start in range(0, len(batch), 200):  # pairs take more room than texts
                part, rows = batch.iloc[start:start + 200], []
                for text in part["text"]:
                    aligned = aligner.align(text)
                    if aligned is None:
                        rows.append((0, 0, 0, 0, "", [], [], []))
                        continue
                    n_a, n_b, groups, links = aligned
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((n_a, n_b, groups.count(";") + 1, len(links), hashlib.sha256(groups.encode()).hexdigest(),
                                 (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)))
                columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"]
                yield pd.DataFrame(rows, columns=columns).assign(doc_id=part["doc_id"].to_numpy())
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    found = texts.mapInPandas(align, "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                     "a array<int>, b array<int>, times array<int>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("row", F.monotonically_increasing_id())


def align_tokens(docs: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary line up in each document.

    Per row: ``n_a, n_b`` tokens, ``n_groups`` between shared token ends,
    ``n_links`` of overlapping tokens, ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``. A link's count is the number of documents that hold
    its id pair: ``count_sum`` adds them up, ``n_best`` counts the links whose
    pair is the most common one of its first id. Null and empty texts, and those
    whose bytes a tokenizer changes, have zeros and an empty digest. Ids may be
    null or repeated; every row gets its own result.

    ``tokenizers`` is the vocabularies' folder on every executor, by default
    the one that TOKENIZER_DIR names. At most ``FREQUENT`` pairs can hold more
    than that share of all pairs, so these are broadcast; only the others shuffle.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "alignment")
    _aligned(docs, tokenizers or os.environ["TOKENIZER_DIR"]).write.parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents")).checkpoint()
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("documents") * FREQUENT > total))
    rare = counts.where(F.col("documents") * FREQUENT <= total)

    def scored(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                         F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    scores = (scored(links.join(frequent, ["a", "b"])).union(scored(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("a", "b", "times").join(scores, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def corpus_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of the whole corpus."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"))
