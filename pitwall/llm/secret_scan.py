"""Secrets in texts: known forms, and random strings that a tokenizer gives away.

A byte-pair vocabulary has long tokens for what people write and only short
ones for random characters. A string with few characters per token is thus
likely a key or password, once digests and identifiers are set aside.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

# A value given to a name that means a credential; only ASCII letters match in either case.
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Splits words before a vocabulary's merges apply, as the vocabulary expects.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_DIGEST = re.compile(r"(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}")
_IDENTIFIER = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[a-z]+([_-][a-z]+)*[_-]?[0-9]{1,6}")

Span = tuple[str, int, int]


def known_forms(text: str) -> list[Span]:
    """Assignments of 8 or more characters, access keys, and hexadecimal runs of 32 or more."""
    found = []
    lowered = text.encode("utf-8", "replace").lower()
    if any(name in lowered for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def load_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("vocabulary", pat_str=_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted((start, end) for _, start, end in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def random_strings(text: str, known: list[Span], vocabulary: tiktoken.Encoding, max_chars_per_token: float) -> list[Span]:
    """Strings of letters and digits with few characters per token, apart from ``known`` spans."""
    found, (starts, ends) = [], _merged(known)

    def is_known(start: int, end: int) -> bool:
        following = bisect_right(ends, start)  # the first stretch that ends later
        return following < len(starts) and starts[following] < end
    for m in _CANDIDATE.finditer(text):
        string = m.group()
        if (_MIXED.match(string) and not _DIGEST.fullmatch(string) and not _IDENTIFIER.fullmatch(string)
                and not is_known(*m.span())
                and len(string) <= max_chars_per_token * len(vocabulary.encode_ordinary(string))):
            found.append(("random", *m.span()))
    return found


def scan_secrets(docs: DataFrame, vocabulary_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 max_chars_per_token: float = 2.0) -> DataFrame:
    """``doc_id, spans``: where secrets stand in each whole text, for every row.

    ``spans`` holds (kind, start, end) in code points, end exclusive, sorted by
    start and then by the order of ``KINDS``. Null and empty texts have none.
    ``vocabulary_file`` is a list of tiktoken ranks and defaults to
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names; it is read
    once, where the job is started.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = known_forms(text or "")
                spans = known + random_strings(text or "", known, vocabulary, max_chars_per_token)
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": rows})
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    found = (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
             .mapInPandas(scan, "doc_id string, spans array<struct<kind: string, start: long, end: long>>"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
