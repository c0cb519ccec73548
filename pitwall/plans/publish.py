"""Publishing the models, rebuilding one season, and the season refresh.

Staging models and the status decoder are published as views; the dimension
is stored whole and unpartitioned; facts and reports are stored partitioned by
year, with rows kept together by race and driver (and compound). Each stored
model is read back before the next one uses it, so every report starts from
stored facts rather than recomputing the lineage from the landed files, and a
lost executor only recomputes the step it was running.
"""

from __future__ import annotations

import threading
import time
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitwall.operators.quality import CHECKS, DIMENSION, model_checks
from pitwall.plans import marts, reports, staging
from pitwall.plans.loads import (
    LAP_KEY,
    RESULT_KEY,
    Warehouse,
    keyed_laps,
    keyed_results,
    latest_season,
    merge_season,
    trial_landing,
)
from pitwall.plans.models import Models, models
from pitwall.sources.landing import landed_laps, landed_results
from pitwall.sources.storage import fresh_dir, publish_view, write_table

VIEWS = ["stg_laps", "stg_results", "int_track_status"]
STORED = [
    "dim_season_drivers_teams", "fct_laps", "fct_results", "rpt_tyre_degradation",
    "rpt_pit_efficiency", "rpt_race_result_vs_pace",
]
SEASON_MODELS = STORED[1:]
CLUSTER = {
    "fct_laps": ["event_id_within_year", "driver_number"],
    "fct_results": ["event_id_within_year", "driver_number"],
    "rpt_tyre_degradation": ["event_id_within_year", "driver_number", "compound"],
    "rpt_pit_efficiency": ["event_id_within_year", "driver_number"],
    "rpt_race_result_vs_pace": ["event_id_within_year", "driver_number", "compound"],
}
# Models each model is built from.
DEPENDS = {
    "stg_laps": [],
    "stg_results": [],
    "int_track_status": ["stg_laps"],
    DIMENSION: ["stg_results"],
    "fct_laps": ["stg_laps", DIMENSION, "int_track_status"],
    "fct_results": ["stg_results", DIMENSION],
    "rpt_tyre_degradation": ["fct_laps", "fct_results"],
    "rpt_pit_efficiency": ["fct_laps"],
    "rpt_race_result_vs_pace": ["fct_results", "rpt_tyre_degradation", "rpt_pit_efficiency"],
}
ORDER = list(DEPENDS)


class ModelStore:
    """Stored models below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the stored model whole and return it as read back."""
        if name == DIMENSION:
            write_table(df, self.path(name))
        else:
            write_table(df, self.path(name), ["year"], CLUSTER[name])
        return self.read(name)

    def replace_season(self, name: str, df: DataFrame, year: int) -> None:
        """Replace one season's rows, also by none."""
        season = df.where(F.col("year") == year).drop("year")
        write_table(season, f"{self.path(name)}/year={year}", cluster_by=CLUSTER[name])


def build(name: str, built: dict[str, DataFrame]) -> DataFrame:
    """One model from the models it depends on."""
    if name == "int_track_status":
        return staging.track_status_flags(built["stg_laps"])
    if name == DIMENSION:
        return marts.season_drivers_teams(built["stg_results"])
    if name == "fct_laps":
        return marts.lap_facts(built["stg_laps"], built[DIMENSION])
    if name == "fct_results":
        return marts.result_facts(built["stg_results"], built[DIMENSION])
    if name == "rpt_tyre_degradation":
        return reports.tyre_degradation(built["fct_laps"], built["fct_results"])
    if name == "rpt_pit_efficiency":
        return reports.pit_efficiency(built["fct_laps"])
    if name == "rpt_race_result_vs_pace":
        return reports.result_vs_pace(
            built["fct_results"], built["rpt_tyre_degradation"], built["rpt_pit_efficiency"])
    raise KeyError(name)


def publish_all(ms: Models, store: ModelStore) -> dict[str, DataFrame]:
    """Publish the views and store the dimension, facts and reports."""
    built: dict[str, DataFrame] = {
        "stg_laps": publish_view(ms.stg_laps, "stg_laps"),
        "stg_results": publish_view(ms.stg_results, "stg_results"),
    }
    built["int_track_status"] = publish_view(build("int_track_status", built), "int_track_status")
    for name in STORED:
        built[name] = store.store(name, build(name, built))
    return built


def stored_counts(store: ModelStore) -> DataFrame:
    """Rows per stored model and year, read from the stored tables."""
    out = None
    for name in STORED:
        counts = store.read(name).groupBy("year").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "year", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def publish_models(spark: SparkSession, root: str) -> DataFrame:
    """Build and store all nine models over the landed tables; report rows per
    stored model and year."""
    store = ModelStore(spark, fresh_dir(spark, "models"))
    publish_all(models(spark, root), store)
    return stored_counts(store)


def rebuild_season(ms: Models, store: ModelStore, year: int) -> None:
    """Rebuild the dimension whole and replace only ``year`` in facts and reports.

    Every join and window of the facts and reports stays within a season, so
    the season's rows come from that season's inputs alone, and Spark prunes
    the other seasons at the scan.
    """
    built: dict[str, DataFrame] = {
        "stg_laps": ms.stg_laps.where(F.col("year") == year),
        "stg_results": ms.stg_results,
    }
    built[DIMENSION] = store.store(DIMENSION, build(DIMENSION, built))
    built["stg_results"] = ms.stg_results.where(F.col("year") == year)
    built["int_track_status"] = build("int_track_status", built)
    for name in SEASON_MODELS:
        store.replace_season(name, build(name, built), year)
        built[name] = store.read(name).where(F.col("year") == year)


def rebuild_season_models(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """After a full publish, rebuild one season's fact and report partitions
    (the latest season by default) and report their rows for that season."""
    year = latest_season(spark, root) if year is None else year
    ms = models(spark, root)
    store = ModelStore(spark, fresh_dir(spark, "models"))
    publish_all(ms, store)
    rebuild_season(ms, store, year)
    out = None
    for name in SEASON_MODELS:
        n = store.read(name).where(F.col("year") == year).groupBy().agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        out = n if out is None else out.unionByName(n)
    return out


REPORT_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("failures", LongType(), True),
])


class RunInProgress(RuntimeError):
    """Another run holds the folder."""


@contextmanager
def single_run(spark: SparkSession, folder: str, expires_seconds: float = 3600):
    """Hold the folder for one run: a second one at the same time is refused.

    Runs are numbered: each creates the next file in ``_runs``, which the file
    system lets only one of them do, rewrites it again and again while it lives,
    and marks it done at its end. So a run may take any time, and one that
    crashed holds the folder until its file is ``expires_seconds`` old.
    """
    jvm = spark.sparkContext._jvm
    runs = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_runs")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(runs)
    found = {f.getPath().getName(): f.getModificationTime() for f in fs.listStatus(runs)}
    last = max((int(name) for name in found if name.isdigit()), default=0)
    if last and f"{last}.done" not in found and time.time() - found[str(last)] / 1000 < expires_seconds:
        raise RunInProgress(f"run {last} holds {folder}")
    own = jvm.org.apache.hadoop.fs.Path(runs, str(last + 1))
    try:
        fs.create(own, False).close()
    except Py4JJavaError as error:
        raise RunInProgress(f"run {last + 1} holds {folder}") from error
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(expires_seconds / 20):
            try:
                fs.create(own, True).close()
            except Py4JJavaError:
                continue  # a file system that fails for a moment; the next renewal comes well before the end
    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        ended.set()
        renewal.join()
        fs.create(own.suffix(".done"), False).close()


def refresh_in(spark: SparkSession, root: str, folder: str, year: int, trial: bool = False) -> list:
    """Load ``year`` into the raw tables below ``folder``, rebuild every model
    over all loaded years, and run the key checks in dependency order.

    A model is built, and its checks run, only when every model it depends on
    passed all of its checks; the checks of skipped models report NULL.
    ``trial`` loads the season's first non-testing event only. Returns the 25
    report rows.
    """
    with single_run(spark, folder):
        warehouse = Warehouse(spark, f"{folder}/raw").ensure()
        if trial:
            laps, results = trial_landing(spark, root, year, fresh_dir(spark, "trial"))
        else:
            laps, results = landed_laps(spark, root), landed_results(spark, root)
        merge_season(warehouse.laps, keyed_laps(laps), LAP_KEY, year)
        merge_season(warehouse.results, keyed_results(results), RESULT_KEY, year)
        ms = Models(warehouse.laps.read(), warehouse.results.read())
        store = ModelStore(spark, f"{folder}/models")
        built: dict[str, DataFrame] = {}
        ok: dict[str, bool] = {}
        failures: dict[tuple[str, str, str], int | None] = {c: None for c in CHECKS}
        for name in ORDER:
            if not all(ok.get(d, False) for d in DEPENDS[name]):
                ok[name] = False
                continue
            if name in VIEWS:
                df = ms.stg_laps if name == "stg_laps" else ms.stg_results if name == "stg_results" \
                    else build(name, built)
                built[name] = publish_view(df, name)
            else:
                built[name] = store.store(name, build(name, built))
            rows = model_checks(name, built[name], built.get(DIMENSION))
            found = rows.collect() if rows is not None else []
            for r in found:
                failures[(r["model"], r["column_name"], r["check_name"])] = r["failures"]
            ok[name] = all(r["failures"] == 0 for r in found)
    return [(m, c, k, failures[(m, c, k)]) for m, c, k in CHECKS]


def refresh_season(spark: SparkSession, root: str, year: int | None = None, warehouse: str | None = None,
                   trial: bool = False) -> DataFrame:
    """Load one season (the latest by default), rebuild the models, run the 25
    key checks and report them.

    ``warehouse`` names the folder of the raw tables and models, which keeps
    the seasons of earlier runs; without it the run starts an empty one.
    ``trial`` stops at the season's first non-testing event.
    """
    year = latest_season(spark, root) if year is None else year
    rows = refresh_in(spark, root, warehouse or fresh_dir(spark, "refresh"), year, trial)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def landed_years(spark: SparkSession, root: str) -> list[int]:
    """Seasons with landed laps or results, in order."""
    years = landed_laps(spark, root).select("year").union(landed_results(spark, root).select("year")).distinct()
    return sorted(r["year"] for r in years.collect())


def backfill_warehouse(spark: SparkSession, root: str, warehouse: str | None = None, trial: bool = False) -> DataFrame:
    """Refresh every landed season in turn in one warehouse, and report the key checks after each.

    Each season joins those loaded before it, by this run or earlier ones. A run
    that stopped is taken up by running it again: seasons it has loaded are not
    loaded twice. ``warehouse`` and ``trial`` are those of ``refresh_season``.
    """
    folder = warehouse or fresh_dir(spark, "backfill")
    rows = [(year, *row) for year in landed_years(spark, root) for row in refresh_in(spark, root, folder, year, trial)]
    return spark.createDataFrame(rows, StructType([StructField("loaded_year", LongType(), False), *REPORT_SCHEMA.fields]))
