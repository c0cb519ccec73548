"""Ingesting landed files as they arrive, with Structured Streaming.

The landed lap (or result) files are read as a file stream. Each micro-batch
is merged into the raw table by ``foreachBatch``: within the batch, a key's
rows of its earliest landing win (the first-load rule, so arrivals behave as
if applied in ascending landing time), ids already stored for their race are
dropped, and keyless rows go in once per arrival. Each micro-batch is one load
of the raw table, named in its ledger by checkpoint and batch id: a batch that
was committed there is skipped when the stream delivers it again after a
restart, and one that stopped half way is written again. Together with the
stream's checkpoint, every arrival is stored exactly once.

A stateful streaming operator is not needed: the stored table itself is the
state the merge consults, so nothing grows in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.first_load import keep_first_landing
from pitwall.plans.loads import FILE, LAP_KEY, RESULT_KEY, keyed_laps, keyed_results
from pitwall.schemas import LANDED_LAP_SCHEMA, LANDED_RESULT_SCHEMA
from pitwall.sources.landing import LAP_TABLE, RESULT_TABLE, conform_laps, conform_results, table_path
from pitwall.sources.raw_tables import RawTable, lap_table, new_rows, result_table
from pitwall.sources.storage import fresh_dir


def stored_files(batch: DataFrame) -> DataFrame:
    """The landed files of the micro-batch, stored so that Spark knows how few they are."""
    spark, path = batch.sparkSession, fresh_dir(batch.sparkSession, "arrivals")
    files = batch.select(*FILE).distinct()
    files.write.parquet(path)
    return spark.read.schema(files.schema).parquet(path)


def first_arrivals(batch: DataFrame, files: DataFrame, has_key: Column, key: list[str]) -> DataFrame:
    """Rows of each key's earliest landing, and every row without a key.

    A key holds its race, so only races that landed more than once have landings
    to compare. The rows of all others are first as they are and need no shuffle.
    """
    again = files.groupBy("year", "event_id").agg(F.count("*").alias("landings")).where("landings > 1")
    rows = batch.join(again, ["year", "event_id"], "left")
    compared = has_key & F.col("landings").isNotNull()
    alone = rows.where(~compared & (~has_key | F.col("landed_at").isNotNull()))
    return keep_first_landing(rows.where(compared), key).unionByName(alone).drop("landings")


def merge_arrivals(table: RawTable, batch: DataFrame, key: list[str], name: str) -> None:
    """Merge the micro-batch ``name`` of keyed landed rows into ``table``, unless it is stored already."""
    if table.has_batch(name):
        return
    id_col = table.id_col
    files = stored_files(batch)
    arrivals = table.add_id(first_arrivals(batch, files, table.has_key(), key)).withColumn("loaded_at", F.col("landed_at"))
    covered = {r["year"]: r["until"] for r in
               files.groupBy("year").agg(F.max("landed_at").alias("until")).collect()}
    # Only the seasons in the batch can hold its ids, so the stored side is
    # pruned to those season partitions before the anti join.
    stored = table.read().where(F.col("year").isin(list(covered)))
    fresh = new_rows(arrivals, stored, id_col)
    table.write_load(fresh, covered, files, name)


def ingest_stream(spark: SparkSession, source: str, schema, prepare, table: RawTable,
                  key: list[str], checkpoint: str, files_per_batch: int | None = None) -> None:
    """Run the file stream over ``source``, a folder or one file, into
    ``table`` until all available files are processed."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Only a glob may name a single file; this one matches the source alone.
    stream = prepare(reader.parquet(f"{source[:-1]}[{source[-1]}]"))

    def each(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch more than once; keep it for the duration.
        # A lost block is recomputed from the source files of this batch.
        batch.persist()
        try:
            merge_arrivals(table, batch, key, f"{checkpoint}#{batch_id}")
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _lap_rows(stream: DataFrame) -> DataFrame:
    return keyed_laps(conform_laps(stream))


def _result_rows(stream: DataFrame) -> DataFrame:
    return keyed_results(conform_results(stream))


def stream_landed_laps(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed lap files under the folder ``root`` as a stream into
    a new raw lap table and return the stored table."""
    target = fresh_dir(spark, "stream-laps")
    table = lap_table(spark, f"{target}/laps_raw").ensure()
    ingest_stream(spark, table_path(root, LAP_TABLE), LANDED_LAP_SCHEMA, _lap_rows, table, LAP_KEY,
                  f"{target}/_checkpoint")
    return table.read()


def stream_landed_results(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed result files as a stream into a new raw result table."""
    target = fresh_dir(spark, "stream-results")
    table = result_table(spark, f"{target}/results_raw").ensure()
    ingest_stream(spark, table_path(root, RESULT_TABLE), LANDED_RESULT_SCHEMA, _result_rows, table,
                  RESULT_KEY, f"{target}/_checkpoint")
    return table.read()
