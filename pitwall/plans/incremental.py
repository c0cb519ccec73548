"""Keeping the models of a standing warehouse up to date by the races that changed.

New files are loaded into the raw tables, and only the races they touch pass
through the facts and reports. A late result can also change the season's table
of drivers and teams, and with it the keys of other races; those are found from
the keys that differ. Facts and reports are stored by season, each update's races
apart. A ledger names the update that each race was last written by, so readers
see one version of it, and an update that stopped half way is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.quality import DIMENSION
from pitwall.plans.loads import LAP_KEY, RESULT_KEY, Warehouse, keyed_laps, keyed_results, merge_seasons
from pitwall.plans.marts import DIM_JOIN
from pitwall.plans.publish import CLUSTER, SEASON_MODELS, build, single_run
from pitwall.plans.staging import stage_laps, stage_results
from pitwall.schemas import RACE
from pitwall.sources.landing import landed_laps, landed_results
from pitwall.sources.storage import cluster_layout, fresh_dir

FACTS = {"fct_laps": "laps", "fct_results": "results"}
STATUS = "int_track_status"
LEDGER_SCHEMA = "number long, version string, year long, event_id_within_year long, loads array<string>"
CHANGE_SCHEMA = "year long, event_id_within_year long, new_laps long, new_results long, laps long, results long"


class StandingWarehouse:
    """Raw tables and models below one folder, updated by changed races."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = Warehouse(spark, f"{self.root}/raw").ensure()
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(f"{self.root}/_updates")

    def ledger(self) -> DataFrame:
        """A row for each update (without a race) and for each race it wrote."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/_updates")

    def last_update(self) -> tuple[int, str | None]:
        """Number and version of the latest update; 0 and None before the first."""
        last = self.ledger().agg(F.max(F.struct("number", "version"))).first()[0]
        return tuple(last) if last else (0, None)

    def model(self, name: str) -> DataFrame:
        """A model as of the latest update."""
        if name == "stg_laps":
            return stage_laps(self.raw.laps.read())
        if name == "stg_results":
            return stage_results(self.raw.results.read())
        if name in (DIMENSION, STATUS):
            return self.spark.read.parquet(f"{self.root}/{name}/{self.last_update()[1]}")
        current = self.ledger().where("year IS NOT NULL").groupBy(*RACE).agg(F.max_by("version", "number").alias("version"))
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        return rows.join(current, [*RACE, "version"], "left_semi").drop("version")

    def write_races(self, name: str, rows: DataFrame, version: str) -> DataFrame:
        """Store a model's rows of changed races and return them as read back."""
        clustered = cluster_layout(rows.withColumn("version", F.lit(version)), ["year"], CLUSTER[name])
        path = f"{self.root}/{name}"
        clustered.write.mode("append").partitionBy("year", "version").parquet(path)
        stored = self.spark.read.schema(clustered.schema).parquet(path)
        return stored.where(F.col("version") == version).select(*rows.columns)


def _digests(facts: DataFrame) -> DataFrame:
    """Per race, the number of its rows and a digest of them that does not depend on their order."""
    return facts.groupBy(*RACE).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*sorted(facts.columns)).cast("decimal(38,0)")).alias("digest"))


def _races_with_other_keys(before: DataFrame, after: DataFrame, staged: list[DataFrame]) -> DataFrame:
    """Races whose laps or results join a row of the dimension that is new, gone or has another key."""
    old, new = (dim.select(*DIM_JOIN, "season_driver_team_key") for dim in (before, after))
    differ = old.exceptAll(new).union(new.exceptAll(old)).select(*DIM_JOIN).distinct()
    return reduce(DataFrame.union, [rows.join(differ, DIM_JOIN, "left_semi").select(*RACE) for rows in staged])


def update_models(warehouse: StandingWarehouse) -> DataFrame:
    """Pass the races that committed loads have changed through the models.

    Returns ``CHANGE_SCHEMA``: each changed race with the staged rows that were
    new and its rows in the facts. Loads that no update has covered yet are taken
    up, also those of a run that stopped before its models.
    """
    spark, raw = warehouse.spark, warehouse.raw
    number, last = warehouse.last_update()
    covered = {name for row in warehouse.ledger().where("loads IS NOT NULL").select("loads").collect() for name in row["loads"]}
    lap_loads, result_loads = ([name for name in table.loads() if name not in covered] for table in (raw.laps, raw.results))
    if not lap_loads and not result_loads:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    version = uuid.uuid4().hex
    laps, results = warehouse.model("stg_laps"), warehouse.model("stg_results")
    new_laps = stage_laps(raw.laps.read(lap_loads)).checkpoint()
    added = (new_laps.groupBy(*RACE).agg(F.count("*").alias("new_laps"))
             .join(stage_results(raw.results.read(result_loads)).groupBy(*RACE).agg(F.count("*").alias("new_results")), RACE, "full").checkpoint())

    build(DIMENSION, {"stg_results": results}).write.parquet(f"{warehouse.root}/{DIMENSION}/{version}")
    dimension = spark.read.parquet(f"{warehouse.root}/{DIMENSION}/{version}")
    statuses, touched = build(STATUS, {"stg_laps": new_laps}), added.select(*RACE)
    # Only seasons with new rows can change: the dimension's keys hold the year.
    seasons = F.col("year").isin([r["year"] for r in touched.select("year").distinct().collect()])
    laps, results = laps.where(seasons), results.where(seasons)
    if last:
        statuses = statuses.union(warehouse.model(STATUS)).distinct()
        before = warehouse.model(DIMENSION).where(seasons)
        touched = touched.union(_races_with_other_keys(before, dimension.where(seasons), [laps, results]))
    statuses.coalesce(1).write.parquet(f"{warehouse.root}/{STATUS}/{version}")
    touched = touched.distinct().checkpoint()

    built = {name: rows.join(touched, RACE, "left_semi") for name, rows in (("stg_laps", laps), ("stg_results", results))}
    built[DIMENSION] = dimension
    digests, changed = {}, []
    for name in FACTS:
        built[name] = build(name, built).checkpoint()
        digests[name] = _digests(built[name])
        if last:
            before = _digests(warehouse.model(name).where(seasons).join(touched, RACE, "left_semi"))
            changed.append(digests[name].exceptAll(before).select(*RACE))
        else:
            changed.append(digests[name].select(*RACE))
    changed = reduce(DataFrame.union, changed).distinct().checkpoint()
    for name in SEASON_MODELS:
        rows = built[name].join(changed, RACE, "left_semi") if name in FACTS else build(name, built)
        built[name] = warehouse.write_races(name, rows, version)

    races = changed.selectExpr(f"{number + 1}L AS number", f"'{version}' AS version", *RACE, "CAST(NULL AS array<string>) AS loads")
    update = spark.createDataFrame([(number + 1, version, None, None, lap_loads + result_loads)], LEDGER_SCHEMA)
    update.union(races).coalesce(1).write.mode("append").parquet(f"{warehouse.root}/_updates")
    counts = [digests[name].select(*RACE, F.col("rows").alias(column)) for name, column in FACTS.items()]
    found = reduce(lambda rows, other: rows.join(other, RACE, "left"), [changed, added, *counts])
    return found.select(*RACE, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_laps", "new_results", "laps", "results")])


def load_and_update(warehouse: StandingWarehouse, laps: DataFrame, results: DataFrame) -> DataFrame:
    """Load newly landed files (conformed rows) and update the models; files loaded before change nothing."""
    with single_run(warehouse.spark, warehouse.root):
        merge_seasons(warehouse.raw.laps, keyed_laps(laps), LAP_KEY)
        merge_seasons(warehouse.raw.results, keyed_results(results), RESULT_KEY)
        return update_models(warehouse).checkpoint()


def _by_half_year(landed: DataFrame, path: str) -> DataFrame:
    """Landed rows stored once by the half-year (UTC) in which they landed, named
    by its first day in ``batch_start``, so that reading a half-year reads no other."""
    zone = landed.sparkSession.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp("landed_at", zone))
    half = F.make_date(F.year(day), F.when(F.month(day) > 6, 7).otherwise(1), F.lit(1))
    rows = landed.withColumn("batch_start", half)
    rows.hint("rebalance", "batch_start").write.partitionBy("batch_start").parquet(path)
    return landed.sparkSession.read.schema(rows.schema).parquet(path)


def incremental_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring a warehouse up to date with a landing, half a year of files at a time.

    Files go in by when they landed (UTC). Returns the races that each half-year
    changed. Without ``warehouse`` the run starts an empty one.
    """
    standing = StandingWarehouse(spark, warehouse or fresh_dir(spark, "standing"))
    batches = fresh_dir(spark, "batches")
    laps = _by_half_year(landed_laps(spark, root), f"{batches}/laps")
    results = _by_half_year(landed_results(spark, root), f"{batches}/results")
    starts = sorted(r["batch_start"] for r in laps.select("batch_start").union(results.select("batch_start")).distinct().collect())
    changes = [load_and_update(standing, *(rows.where(F.col("batch_start") == start).drop("batch_start") for rows in (laps, results)))
               .select(F.lit(start).alias("batch_start"), "*") for start in starts]
    return reduce(DataFrame.union, changes, spark.createDataFrame([], f"batch_start date, {CHANGE_SCHEMA}"))
