"""Downloaded race sessions into the raw tables, one broken race never stopping the others.

A download holds the laps and results of many races, with durations as intervals
and dates as timestamps. Each race of the calendar lands in folders of its own;
the raw tables load from there.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.values import sanitize_event_name
from pitwall.plans.loads import FILE, Warehouse, load_files
from pitwall.sources.landing import LAP_TABLE, RACE_FOLDERS, RESULT_TABLE, conform_laps, landed_results, normalize_temporal, scan_landed

RACE = ["year", "event_id"]
_SLOTS = 2**40  # places that races hash to


class Ingested(NamedTuple):
    """What an ingest did: ``report`` has a row for each race it stored, ``failed`` one for each it could not land."""

    report: DataFrame
    failed: DataFrame


def race_names(cal: DataFrame) -> DataFrame:
    """Year, event and name of each race of the calendar; of several names the first in text order."""
    return (cal.where(~F.col("EventFormat").eqNullSafe("testing")).groupBy("year", F.col("RoundNumber").alias("event_id"))
            .agg(F.min(sanitize_event_name(F.col("EventName"))).alias("event_name")))


def each_race(job: Callable[[Column], None], races: DataFrame, low: int = 0, high: int = _SLOTS) -> list[tuple[int, int, str]]:
    """Run ``job`` over all races together, and by halves where that fails, down to the races at fault.

    ``job`` takes the condition that selects its races. Returns year, event and
    error of those that fail even alone. With none at fault it is one run; each
    faulty race adds about two for every doubling of the number of races.
    """
    slot = F.pmod(F.xxhash64(*RACE), F.lit(_SLOTS))
    chosen = F.lit(True) if high - low == _SLOTS else (slot >= low) & (slot < high)
    try:
        job(chosen)
        return []
    except (PySparkException, Py4JJavaError) as error:
        found = races.where(chosen).select(*RACE).distinct().limit(2).collect()
        if not found:
            raise
        if len(found) == 1:
            return [(*found[0], str(error).strip().splitlines()[0])]
    middle = (low + high) // 2
    return each_race(job, races, low, middle) + each_race(job, races, middle, high)


def ingest_sessions(laps: DataFrame, results: DataFrame, cal: DataFrame, folder: str) -> Ingested:
    """Land the races of ``laps`` and ``results`` below ``folder`` and load them into raw tables there.

    Both have ``year``, ``event_id`` and ``landed_at``; races that the calendar
    lacks, and testing events, do not land. A race whose rows cannot be read or
    converted is left out whole, laps and results.
    """
    spark, landing = laps.sparkSession, f"{folder}/landing"
    names = race_names(cal).checkpoint()

    def land(chosen: Column) -> None:
        events = names.where(chosen)
        named = results.drop("event_name").where(chosen).join(events, RACE)
        for table, rows in ((LAP_TABLE, laps.where(chosen).join(events, RACE, "left_semi")), (RESULT_TABLE, named)):
            (normalize_temporal(rows, keep=("landed_at",)).hint("rebalance", *RACE)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RACE).parquet(f"{landing}/{RACE_FOLDERS[table]}"))
    failed = spark.createDataFrame(each_race(land, names), "year long, event_id long, error string")
    # Spark knows no size for this short list and would shuffle every lap to join it.
    laps_landed, results_landed = (rows.join(F.broadcast(failed), RACE, "left_anti")
                                   for rows in (scan_landed(spark, landing, LAP_TABLE), landed_results(spark, landing)))
    lap_files = laps_landed.groupBy(*FILE).agg(F.min("LapStartDate").alias("first_lap_start")).checkpoint()
    warehouse = Warehouse(spark, f"{folder}/raw").ensure()
    load_files(warehouse.laps, conform_laps(laps_landed), lap_files)
    load_files(warehouse.results, results_landed)
    stored_laps = warehouse.laps.read().groupBy(*RACE).agg(F.count("*").alias("laps"), F.sum("LapTime").alias("lap_seconds"))
    stored_results = warehouse.results.read().groupBy(*RACE).agg(F.count("*").alias("results"), F.max("Time").alias("winner_seconds"))
    starts = lap_files.groupBy(*RACE).agg(F.min("first_lap_start").alias("first_lap_start"))
    report = (stored_laps.join(stored_results, RACE, "full").join(names, RACE).join(starts, RACE, "left")
              .select(*RACE, "event_name", F.coalesce("laps", F.lit(0)).alias("laps"), F.coalesce("results", F.lit(0)).alias("results"),
                      "lap_seconds", "winner_seconds", "first_lap_start"))
    return Ingested(report, failed)
