"""From raw documents to a training mix, one filter at a time.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and
returns the documents it keeps; ``sf_dir`` holds the corpus tables that some
steps look up. ``run`` writes each step's result as Parquet below the shared
checkpoint folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import drop_contaminated
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.mixing import mix_sources
from pitwall.llm.near_dedup import drop_near_duplicates
from pitwall.llm.toxicity import drop_toxic
from pitwall.sources.storage import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines of 20 characters or more that ten documents share stay in the first one only.

    Lines of more than 50 words do so from the second document on. A document that had nothing else goes.
    """
    cleaned = drop_repeated_lines(docs, min_docs=10, min_chars=20, long_words=50)
    emptied = (F.col("_n_dropped") > 0) & (F.trim("text") == "")
    return (cleaned.where(~emptied).withColumn("n_chars", F.when(F.col("_n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how often each is taken in ``copies``, which replaces a column of that name.

    A row without an id goes by its text. Rows that repeat an id are taken equally often.
    """
    keyed = docs.drop("copies").withColumn("_mixed", F.coalesce("doc_id", F.xxhash64("text")))
    taken = mix_sources(keyed, id_col="_mixed").groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").alias("copies"))
    return keyed.join(taken.where("copies > 0"), "_mixed").drop("_mixed")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
