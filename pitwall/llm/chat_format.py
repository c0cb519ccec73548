"""Conversations as one training text each, with an offset-aligned loss mask.

A whole conversation is rendered from a template and encoded once. The
tokenizer's offsets are then intersected with the sorted spans of the turns to
learn from, by binary search, so no turn is encoded on its own and token
boundaries are those the model will see.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this or other common templates read as control tokens. None has
# its first character anywhere but at its start.
CONTROLS = (START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEP) + "(.*?)" + re.escape(END), re.DOTALL)


class Rendered(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # of the texts to learn from, in order


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]], learn_from: str = "assistant") -> Rendered:
    """The turns (role, text) in the template, and where texts of ``learn_from`` lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEP, escape(text)
        if role == learn_from:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return Rendered("".join(parts), spans)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns that a rendered text was made from."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens (start, end) overlap one of the sorted, disjoint spans."""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    following = np.searchsorted(ends, offsets[:, 0], side="right")
    inside = np.append(starts, np.iinfo(np.int64).max)[following]
    return (inside < offsets[:, 1]) & (offsets[:, 0] < offsets[:, 1])


def masked_text(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """All text under masked tokens (in order), unescaped; what several tokens share counts once."""
    if not len(starts):
        return ""
    reached = np.maximum.accumulate(ends)
    first = np.append(True, starts[1:] > reached[:-1])  # of each run of touching tokens
    last = np.append(first[1:], True)
    return "".join(unescape(text[a:b]) for a, b in zip(starts[first], reached[last], strict=True))


def load_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer that knows the template's marks and reports exact offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, SEP, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def _small(batches: Iterator[pd.DataFrame], rows: int = 100) -> Iterator[pd.DataFrame]:
    """The batches in parts: what is known of a token takes far more room than its text."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.iloc[k:k + rows].reset_index(drop=True)


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, text, tokens, starts, ends, mask``.

    ``turns`` has a row per turn. Rows are ordered by turn (null first), then
    role and text, so ties and repeated rows always come out alike. Null roles
    and texts are empty. ``starts`` and ``ends`` are the tokens' offsets in
    ``text`` in code points and ``mask`` marks the tokens to learn from: each
    overlaps a ``learn_from`` text, and as marks are tokens of their own none
    reaches beyond it. ``tokenizer_file`` defaults to byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names; it is read once, where the job is started.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition)
        for batch in _small(batches):
            rendered = [render([(t["role"], t["text"]) for t in rows], learn_from) for rows in batch["turns"]]
            encoded = tokenizer.encode_batch([r.text for r in rendered], add_special_tokens=False)
            offsets = [np.array(e.offsets, np.int64).reshape(-1, 2) for e in encoded]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "text": [r.text for r in rendered],
                "tokens": [e.ids for e in encoded],
                "starts": [o[:, 0].astype(np.int32) for o in offsets],
                "ends": [o[:, 1].astype(np.int32) for o in offsets],
                "mask": [token_mask(o, r.spans) for o, r in zip(offsets, rendered, strict=True)],
            })

    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    whole = (turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("conv_id", F.col("conv_id").cast("string")))
    formatted = whole.mapInPandas(encode, "conv_id string, text string, tokens array<int>, starts array<int>, "
                                          "ends array<int>, mask array<boolean>")
    return formatted.withColumn("conv_id", F.col("conv_id").cast("long"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted rows say: ``conv_id, turns, loss_text, formatted_chars``.

    ``turns`` (role, text) are parsed from the rendered text, ``loss_text`` is
    the text under the loss mask, both with escapes undone.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "turns": [[{"role": role, "text": text} for role, text in parse(t)] for t in batch["text"]],
                "loss_text": [masked_text(r.text, r.starts[r.mask.astype(bool)], r.ends[r.mask.astype(bool)])
                              for r in batch.itertuples()],
                "formatted_chars": batch["text"].str.len(),
            })
    back = formatted.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        read, "conv_id string, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
    return back.withColumn("conv_id", F.col("conv_id").cast("long"))
