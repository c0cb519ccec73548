"""Language identification by compression.

A text compresses best next to text of its own language. Each known language
has a zstandard dictionary of raw sample text; a document is encoded with every
dictionary, and the smallest result names its language. If another comes
close, the answer is marked as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_OTHER = regex.compile(r"\P{L}+")
_BLOCK = 2048  # bytes encoded at a time, so the dictionary counts through the whole of a long text
_LEVEL = 3


def _letters(text: str) -> bytes:
    """The text's words in lower case; marks, digits and markup say nothing about language."""
    return _OTHER.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = 64,
                     sample_chars: int = 2000) -> dict[str, bytes]:
    """Dictionary text for each language: passages of ``sample_texts`` of its texts.

    Texts, and where in a text its passage begins, are drawn by hash, so every
    run takes the same ones, and copies count as one, lest a dictionary repeat a single text. At most
    ``sample_texts * sample_chars`` characters a language reach the caller.
    Rows without text or language are left out.
    """
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - sample_chars, F.lit(0)) + 1) + 1
    passages = (labelled.where(text.isNotNull() & (text != "") & F.col(lang_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.substring(text, place.cast("int"), F.lit(sample_chars)).alias("passage"))
              .withColumn("draw", F.xxhash64("passage")))
    lowest = (passages.select("lang", "draw").distinct()
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
              .where(F.col("rank") <= sample_texts))
    drawn = passages.join(F.broadcast(lowest), ["lang", "draw"]).groupBy("lang", "rank").agg(F.min("passage").alias("passage"))
    samples: dict[str, list[bytes]] = {}
    for row in drawn.orderBy("lang", "rank").collect():
        samples.setdefault(row.lang, []).append(_letters(row.passage))
    return {lang: b" ".join(texts) for lang, texts in samples.items()}


class Classifier:
    """The compressors of all languages, made once in each task."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.languages = sorted(samples)
        self.compressors = []
        for lang in self.languages:
            known = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language, and by what share it beats the next one."""
        data = _letters(text or "")
        if not self.languages or not data:
            return UNDETERMINED, 0.0
        blocks = [data[k:k + _BLOCK] for k in range(0, len(data), _BLOCK)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        return self.languages[best], 1.0 - sizes[best] / min(others) if others else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                       min_margin: float = 0.02) -> DataFrame:
    """``doc_id, lang_pred, score, certain`` for every row.

    ``score`` is the share by which the best language's encoding is smaller
    than the next one's (0 to 1); below ``min_margin`` the answer is rejected
    as not ``certain``. Ties go to the first language by name. A null text or
    one without a letter is ``und`` with score 0.
    """
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(samples)
        for batch in batches:
            found = pd.DataFrame([classifier.classify(t) for t in batch["text"]], columns=["lang_pred", "score"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": found["lang_pred"].astype(object),
                                "score": found["score"].astype(float), "certain": found["score"] >= min_margin})
    # Beside a null, pandas would turn long ids into floats, so they pass as text.
    found = (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
             .mapInPandas(classify, "doc_id string, lang_pred string, score double, certain boolean"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept apart to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, language_samples(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "certain")
