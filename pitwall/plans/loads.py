"""Season loads into the raw tables, and the all-season load that survives restarts.

``merge_season`` is the merge of one season: it replays the season's landings
in ascending landing time against the stored table and inserts only rows whose
id is new for their race (rows without an id every time). The replay is one
distributed pass (see ``pitwall.operators.replay``); the write is one load of
the raw table, committed in its ledger. A season whose landed files have all
been read by earlier loads is skipped, so running the all-season load again after
a stop, at any moment, finishes with exactly the rows of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.replay import landed_files, loads_in_turn
from pitwall.functions.keys import with_result_id
from pitwall.plans.staging import ENTRY_CAR, entry_car
from pitwall.schemas import RAW_RESULT_FIELDS, RAW_RESULT_SCHEMA
from pitwall.sources.landing import (
    LAP_TABLE,
    RESULT_TABLE,
    calendar,
    conform_laps,
    conform_results,
    landed_laps,
    landed_results,
    scan_lap_files,
    scan_landed,
    scan_result_files,
    table_path,
)
from pitwall.sources.landing_writer import (
    land_races,
    land_results,
    read_landed_lap_folders,
    read_landed_result_folders,
)
from pitwall.sources.raw_tables import RawTable, lap_table, new_rows, result_table
from pitwall.sources.storage import fresh_dir

LAP_KEY = ["year", "event_id", ENTRY_CAR, "LapNumber"]
RESULT_KEY = ["year", "event_id", "DriverNumber"]
FILE = ["year", "event_id", "landed_at"]  # what names a landed file


def keyed_laps(conformed: DataFrame) -> DataFrame:
    """Conformed laps with the car number as it appears in the key; ids are
    added later, on the rows a load keeps."""
    return conformed.withColumn(ENTRY_CAR, entry_car())


def keyed_results(conformed: DataFrame) -> DataFrame:
    return conformed


def merge_seasons(table: RawTable, keyed: DataFrame, key: list[str], years: list[int] | None = None) -> int:
    """Load the landed rows of ``years`` (all landed seasons by default) into
    ``table`` as one load; returns the rows inserted.

    Seasons without a file that earlier loads have not read are skipped. In the
    others every row with a new id goes in, also from a file that landed before
    others already loaded, and keyless rows once for each load that reads them.
    Seasons never share a key, so loading several together gives the same rows
    as loading them one after another, in any order.
    """
    rows = keyed if years is None else keyed.where(F.col("year").isin(list(years)))
    files = landed_files(rows, table.has_key()).checkpoint()
    known = table.loaded_files().checkpoint()  # several steps below ask for it
    fresh = files.join(known, ["year", "event_id", "landed_at"], "left_anti")
    pending = {r["year"]: r["until"] for r in fresh.groupBy("year").agg(F.max("landed_at").alias("until")).collect()}
    if not pending:
        return 0
    in_pending = F.col("year").isin(list(pending))
    loaded = known.where(in_pending)
    files = files.where(in_pending)
    replay = loads_in_turn(rows.where(in_pending), files, table.has_key(), key, table.add_id, table.columns,
                           None if loaded.isEmpty() else loaded)
    fresh_rows = new_rows(replay, table.read().where(in_pending), table.id_col)
    return table.write_load(fresh_rows, pending, files)


def merge_season(table: RawTable, keyed: DataFrame, key: list[str], year: int) -> int:
    """Load one season's landed rows into ``table``."""
    return merge_seasons(table, keyed, key, [year])


def load_files(table: RawTable, keyed: DataFrame, files: DataFrame | None = None) -> int:
    """Load landed rows that hold one file of each race, all at once; returns the rows inserted.

    Files that earlier loads have read are left out. Of the others, every row
    with a new id and every keyless row goes in once. ``files`` are the files of
    the rows, if the caller has them listed; otherwise the rows are read for it.
    """
    known = table.loaded_files()
    rows = keyed.join(known, FILE, "left_anti")
    files = (keyed if files is None else files).select(*FILE).distinct().join(known, FILE, "left_anti").checkpoint()
    covered = {r["year"]: r["until"] for r in files.groupBy("year").agg(F.max("landed_at").alias("until")).collect()}
    if not covered:
        return 0
    fresh = new_rows(table.add_id(rows).withColumn("loaded_at", F.col("landed_at")), table.read(), table.id_col)
    return table.write_load(fresh, covered, files)


class Warehouse:
    """The two raw tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.laps = lap_table(spark, f"{self.root}/laps_raw")
        self.results = result_table(spark, f"{self.root}/results_raw")

    def ensure(self) -> "Warehouse":
        self.laps.ensure()
        self.results.ensure()
        return self


def load_all(spark: SparkSession, landing_root: str, warehouse: Warehouse,
             stop=None) -> None:
    """Load every landed season, laps then results.

    ``stop`` is called before each table's load with the table name; it lets
    an operator drill or a test interrupt the run at a chosen point.
    """
    laps = keyed_laps(landed_laps(spark, landing_root))
    results = keyed_results(landed_results(spark, landing_root))
    warehouse.ensure()
    for table, keyed, key in ((warehouse.laps, laps, LAP_KEY), (warehouse.results, results, RESULT_KEY)):
        if stop is not None:
            stop(table.name)
        merge_seasons(table, keyed, key)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Rows and keyless rows per raw table and season."""
    def sizes(table: RawTable) -> DataFrame:
        return table.read().groupBy("year").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(table.id_col).isNull()).alias("null_id_rows"),
        ).select(F.lit(table.name).alias("table_name"), "year", "row_count", "null_id_rows")
    return sizes(warehouse.laps).unionByName(sizes(warehouse.results))


def latest_season(spark: SparkSession, landing_root: str, landed=landed_laps) -> int:
    """The latest season with landed laps, or with rows of another ``landed`` table."""
    return landed(spark, landing_root).agg(F.max("year")).first()[0]


# Jobs of (spark, landing root) ----------------------------------------------------------

def load_season_laps(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Load one season's landed laps (the latest season by default) into a new
    year-partitioned raw lap table and return that season's stored rows."""
    year = latest_season(spark, root) if year is None else year
    table = lap_table(spark, f"{fresh_dir(spark, 'laps-raw')}/laps_raw").ensure()
    merge_season(table, keyed_laps(landed_laps(spark, root)), LAP_KEY, year)
    return table.read().where(F.col("year") == year)


def load_season_results(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Load one season's landed results (the latest by default) into a new raw result table."""
    year = latest_season(spark, root, landed_results) if year is None else year
    table = result_table(spark, f"{fresh_dir(spark, 'results-raw')}/results_raw").ensure()
    merge_season(table, keyed_results(landed_results(spark, root)), RESULT_KEY, year)
    return table.read().where(F.col("year") == year)


def load_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed season into new raw tables and report their sizes."""
    warehouse = Warehouse(spark, fresh_dir(spark, "warehouse"))
    load_all(spark, root, warehouse)
    return table_sizes(warehouse)


class Interrupted(RuntimeError):
    """Raised by a drill to stop a load at a chosen point."""


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Interrupt the all-season load, restart it, and report the raw tables,
    which must equal those of one uninterrupted run.

    The run stops after the laps are loaded and before the results; then a
    results load is cut short: it has stored the first race of the last season
    and listed its files, but has no ledger row. The restart skips the committed
    lap load and loads all results; a second restart changes nothing.
    """
    warehouse = Warehouse(spark, fresh_dir(spark, "warehouse"))

    def stop_before_results(name):
        if name == "results_raw":
            raise Interrupted(f"stopped before {name}")

    try:
        load_all(spark, root, warehouse, stop=stop_before_results)
    except Interrupted:
        pass

    results = with_result_id(landed_results(spark, root)).withColumn("loaded_at", F.col("landed_at"))
    table = warehouse.results
    last = results.agg(F.max("year")).first()[0]
    season = results.where(F.col("year") == last)
    first_race = season.agg(F.min("event_id")).first()[0]
    partial = season.where(F.col("event_id") == first_race)
    table.write_rows(partial, "cut-short")
    table.write_files(season, "cut-short")

    load_all(spark, root, warehouse)
    load_all(spark, root, warehouse)
    return table_sizes(warehouse)


# Landing and trial runs -------------------------------------------------------------

def land_race_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every non-testing race's laps and results, one folder per race,
    and read the lap folders back."""
    target = fresh_dir(spark, "landing")
    cal = calendar(spark, root)
    land_races(scan_lap_files(spark, table_path(root, LAP_TABLE)), cal, f"{target}/laps")
    land_results(scan_result_files(spark, table_path(root, RESULT_TABLE)), cal, f"{target}/results")
    return read_landed_lap_folders(spark, f"{target}/laps")


def first_race(cal: DataFrame, year: int) -> int | None:
    """Round number of the season's first non-testing event."""
    events = cal.where((F.col("year") == year) & ~F.col("EventFormat").eqNullSafe(F.lit("testing")))
    return events.agg(F.min("RoundNumber")).first()[0]


def trial_landing(spark: SparkSession, root: str, year: int, target: str) -> tuple[DataFrame, DataFrame]:
    """Land only the season's first non-testing event below ``target``: its conformed laps and results.

    The event's latest lap and result files land. If it has none, nothing does;
    no other event is tried.
    """
    cal = calendar(spark, root)
    race = (F.col("year") == year) & (F.col("event_id") == F.lit(first_race(cal, year)))
    land_races(scan_landed(spark, root, LAP_TABLE).where(race), cal, f"{target}/laps")
    land_results(scan_landed(spark, root, RESULT_TABLE).where(race), cal, f"{target}/results")
    return (conform_laps(read_landed_lap_folders(spark, f"{target}/laps")),
            conform_results(read_landed_result_folders(spark, f"{target}/results")))


def trial_first_race(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Trial run: land and load only the season's first non-testing event into
    empty raw tables, and return the stored laps."""
    year = latest_season(spark, root) if year is None else year
    target = fresh_dir(spark, "trial")
    laps, results = trial_landing(spark, root, year, f"{target}/landing")
    warehouse = Warehouse(spark, f"{target}/warehouse").ensure()
    merge_season(warehouse.laps, keyed_laps(laps), LAP_KEY, year)
    merge_season(warehouse.results, keyed_results(results), RESULT_KEY, year)
    return warehouse.laps.read()


# Latest-wins load --------------------------------------------------------------------

def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (latest landing first).

    A max over a struct is a partial aggregate, so a key holding many rows is
    reduced on each task before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(best.alias("_best")).select("_best.*")


def upsert_rows(stored: DataFrame, batch: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Stored rows updated by the batch: per key, the row with the latest
    ``loaded_at`` wins; new keys are inserted."""
    both = stored.select(*columns).unionByName(batch.select(*columns))
    order = ["loaded_at"] + [c for c in columns if c != "loaded_at"]
    return latest_per_key(both, key, order).select(*columns)


def upsert_corrected_results(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins load of results: later landings replace earlier versions.

    Rows without a driver number have no key; they are set aside in a
    quarantine folder instead of being stored. The table is written
    partitioned by year, and only the seasons in the batch are replaced.
    """
    target = fresh_dir(spark, "upsert")
    table_path_ = f"{target}/results_latest"
    quarantine = f"{target}/quarantine"
    columns = [n for n, _ in RAW_RESULT_FIELDS]
    batch = with_result_id(landed_results(spark, root)).withColumnRenamed("landed_at", "loaded_at")
    batch.where(F.col("result_id").isNull()).write.mode("append").partitionBy("year").parquet(quarantine)
    keyed = batch.where(F.col("result_id").isNotNull())
    spark.createDataFrame([], RAW_RESULT_SCHEMA).write.mode("ignore").partitionBy("year").parquet(table_path_)
    stored = spark.read.schema(RAW_RESULT_SCHEMA).parquet(table_path_)
    merged = upsert_rows(stored, keyed, ["year", "event_id", "DriverNumber"], columns).checkpoint(eager=True)
    (merged.hint("rebalance", "year", "event_id").sortWithinPartitions("year", "event_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(table_path_))
    return spark.read.schema(RAW_RESULT_SCHEMA).parquet(table_path_).select(*columns)
