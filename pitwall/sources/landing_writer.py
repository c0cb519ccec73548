"""Writing landed files: one folder per race, laps and results apart.

A landing keeps the latest file of each race: ``year=Y/event_id=N`` holds the
rows of one race as last delivered. Writing uses dynamic partition overwrite,
so a run replaces exactly the races it writes and leaves every other race's
folder alone. Testing events are never landed; a race missing from the
calendar, or with no format, is landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import LANDED_LAP_FIELDS, LANDED_RESULT_SCHEMA, LANDED_LAP_SCHEMA
from pitwall.sources.landing import attach_event_name, normalize_temporal, scan_race_folders
from pitwall.sources.storage import fresh_dir

# Lap columns in the order a landed lap folder is read back: the race first,
# the landing columns next, LapStartDate last.
LANDED_LAP_READBACK = (
    ["year", "event_id"]
    + [n for n, _ in LANDED_LAP_FIELDS if n not in ("year", "event_id", "LapStartDate")]
    + ["LapStartDate"]
)


def testing_races(cal: DataFrame) -> DataFrame:
    """(year, event_id) of calendar events whose format is 'testing'."""
    return cal.where(F.col("EventFormat") == F.lit("testing")).select(
        "year", F.col("RoundNumber").alias("event_id")).distinct()


def latest_files(rows: DataFrame) -> DataFrame:
    """Rows of each race's latest landing only.

    The latest time per race is a partial aggregate, so even a race with a
    very large share of rows is reduced on each task before the shuffle. The
    times are stored first: Spark then knows how few they are and filters the
    rows where it reads them, rather than shuffling them all for the join.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "latest")
    latest = rows.groupBy("year", "event_id").agg(F.max("landed_at").alias("landed_at"))
    latest.write.parquet(path)
    return rows.join(spark.read.schema(latest.schema).parquet(path), ["year", "event_id", "landed_at"], "left_semi")


def land_races(rows: DataFrame, cal: DataFrame, root: str) -> None:
    """Write the latest file of every non-testing race under ``root``,
    replacing only the races written.

    Durations are stored as seconds and dates as ISO text, whatever type the
    download gave them; only the landing time stays a timestamp. Rows are rebalanced by race: each race usually lands in one task and one
    file, while adaptive execution splits a race too large for one task.
    """
    kept = normalize_temporal(rows, keep=("landed_at",)).join(testing_races(cal), ["year", "event_id"], "left_anti")
    (latest_files(kept).hint("rebalance", "year", "event_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "event_id").parquet(root))


def land_results(results: DataFrame, cal: DataFrame, root: str) -> None:
    """Write result files like ``land_races``, each row with its event's name."""
    land_races(attach_event_name(results, cal), cal, root)


def read_landed_lap_folders(spark: SparkSession, root: str) -> DataFrame:
    """Landed lap folders read back as landed, race taken from the folders."""
    return scan_race_folders(spark, LANDED_LAP_SCHEMA, root).select(*LANDED_LAP_READBACK)


def read_landed_result_folders(spark: SparkSession, root: str) -> DataFrame:
    return scan_race_folders(spark, LANDED_RESULT_SCHEMA, root)
