"""Append-only raw tables with a ledger of committed loads.

A raw table is a Parquet folder partitioned by ``year`` and, below it, by
``load_id``, a name that every attempt at a load draws anew. An attempt first
writes its rows to its own partitions, then lists the landed files it read in
``_files``, and last appends one row per season it covers to ``_ledger``.
Readers follow the ledger alone, so what an attempt that stopped half way left
behind is never read, whatever runs next: its name does not come again. A stream
also names its micro-batch in the ledger. Loads happen per run, not per file, so
the number of partitions grows with the number of runs, not with the data.

Merges never update or delete: a load inserts the rows whose id is not yet
stored for their race, and rows without an id every time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pitwall.functions.keys import lap_key_present, result_key_present, with_lap_id, with_result_id
from pitwall.schemas import RAW_LAP_FIELDS, RAW_RESULT_FIELDS, struct

LEDGER = "_ledger"
FILES = "_files"
FILES_SCHEMA = StructType([
    StructField("year", LongType(), True),
    StructField("event_id", LongType(), True),
    StructField("landed_at", TimestampType(), True),
    StructField("load_id", StringType(), False),
])
LEDGER_SCHEMA = StructType([
    StructField("load_id", StringType(), False),
    StructField("year", LongType(), True),
    StructField("source_until", TimestampType(), True),
    StructField("row_count", LongType(), True),
    StructField("batch", StringType(), True),
])


class RawTable:
    """One append-only raw table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, fields, id_col: str, name: str,
                 has_key, add_id):
        self.spark = spark
        self.path = path.rstrip("/")
        self.id_col = id_col
        self.name = name
        self.has_key = has_key
        self.add_id = add_id
        self.columns = [n for n, _ in fields]
        self.schema = struct(list(fields) + [("load_id", StringType())])

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/{LEDGER}"

    @property
    def files_path(self) -> str:
        return f"{self.path}/{FILES}"

    def ensure(self) -> "RawTable":
        """Create the table and its ledger if missing; existing data stays."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").partitionBy("year", "load_id").parquet(self.path)
        self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(self.ledger_path)
        self.spark.createDataFrame([], FILES_SCHEMA).write.mode("ignore").parquet(self.files_path)
        return self

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def loads(self) -> list[str]:
        """Names of the committed loads."""
        return [r["load_id"] for r in self.ledger().select("load_id").distinct().collect()]

    def read(self, loads: list[str] | None = None) -> DataFrame:
        """Rows of committed loads, all by default, in the table's column order."""
        data = self.spark.read.schema(self.schema).parquet(self.path)
        done = self.ledger().select("year", "load_id").distinct()
        if loads is not None:
            data = data.where(F.col("load_id").isin(loads))
        return data.join(done, ["year", "load_id"], "left_semi").select(*self.columns)

    def loaded_files(self) -> DataFrame:
        """Landed files (year, event_id, landed_at) that committed loads have read."""
        done = self.ledger().select("load_id").distinct()
        return (self.spark.read.schema(FILES_SCHEMA).parquet(self.files_path)
                .join(done, "load_id", "left_semi").select("year", "event_id", "landed_at").distinct())

    def has_batch(self, batch: str) -> bool:
        """Whether the stream's micro-batch of that name is committed."""
        return not self.ledger().where(F.col("batch") == batch).isEmpty()

    def write_rows(self, rows: DataFrame, load_id: str) -> None:
        """Store rows under the attempt's own partitions, which no reader sees yet."""
        staged = rows.select(*self.columns).withColumn("load_id", F.lit(load_id))
        (staged.hint("rebalance", "year", "event_id").sortWithinPartitions("year", "event_id")
         .write.mode("append").partitionBy("year", "load_id").parquet(self.path))

    def write_files(self, files: DataFrame, load_id: str) -> None:
        """List the landed files that the attempt has read."""
        (files.select("year", "event_id", "landed_at").distinct().withColumn("load_id", F.lit(load_id))
         .write.mode("append").parquet(self.files_path))

    def commit(self, load_id: str, covered: dict, batch: str | None = None) -> int:
        """Enter the attempt in the ledger, in one file, and return its rows."""
        written = {
            r["year"]: r["n"] for r in
            self.spark.read.schema(self.schema).parquet(self.path)
            .where(F.col("load_id") == load_id).groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        entries = [(load_id, y, until, written.get(y, 0), batch) for y, until in sorted(covered.items())]
        self.spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.ledger_path)
        return sum(written.values())

    def write_load(self, rows: DataFrame, covered: dict, files: DataFrame, batch: str | None = None) -> int:
        """Store one load's rows and commit it in the ledger.

        ``covered`` maps each season the load is responsible for to the latest
        landing time it covers; each gets a ledger row, even with no new rows.
        ``files`` are the landed files it read, ``batch`` the name of a
        stream's micro-batch.
        """
        load_id = uuid.uuid4().hex
        self.write_rows(rows, load_id)
        self.write_files(files, load_id)
        return self.commit(load_id, covered, batch)


def lap_table(spark: SparkSession, path: str) -> RawTable:
    return RawTable(spark, path, RAW_LAP_FIELDS, "lap_id", "laps_raw", lap_key_present, with_lap_id)


def result_table(spark: SparkSession, path: str) -> RawTable:
    return RawTable(spark, path, RAW_RESULT_FIELDS, "result_id", "results_raw",
                    result_key_present, with_result_id)


def new_rows(source: DataFrame, target: DataFrame, id_col: str) -> DataFrame:
    """Source rows whose id is not stored for their race in the target.

    Matching on (year, event_id, id) confines any id collision to one race;
    NULL ids never match, so keyless rows always count as new.
    """
    stored = target.select("year", "event_id", id_col).where(F.col(id_col).isNotNull()).distinct()
    return source.join(stored, ["year", "event_id", id_col], "left_anti")
