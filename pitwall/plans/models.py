"""The nine models over one set of raw tables, built lazily.

``Models`` wires the staging, mart and report transformations together. Each
attribute is a lazy DataFrame, so asking for a report builds one logical plan
from the raw inputs and Catalyst prunes, pushes down and reuses exchanges
across it. ``Models.from_landing`` starts from landed files and applies the
first-load rule, which gives the rows the raw tables hold once every landing
has been loaded; ``Models(raw_laps, raw_results)`` starts from stored raw
tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import marts, reports, staging
from pitwall.sources.landing import landed_laps, landed_results


class Models:
    def __init__(self, raw_laps: DataFrame, raw_results: DataFrame):
        self.raw_laps = raw_laps
        self.raw_results = raw_results

    @classmethod
    def from_landing(cls, spark: SparkSession, root: str) -> "Models":
        laps = staging.stored_laps(landed_laps(spark, root))
        results = staging.stored_results(landed_results(spark, root))
        return cls(laps, results)

    @classmethod
    def from_staged(cls, stg_laps_work: DataFrame, stg_results: DataFrame) -> "Models":
        """Models built on already staged (for example checkpointed) tables."""
        built = cls(None, None)
        built.__dict__["stg_laps_work"] = stg_laps_work
        built.__dict__["stg_results"] = stg_results
        return built

    # Frames ending in _work keep the entry partitioning column for reuse by
    # later steps; the public attributes have exactly the model's columns.

    @cached_property
    def stg_laps_work(self) -> DataFrame:
        return staging.stage_laps(self.raw_laps)

    @cached_property
    def stg_laps(self) -> DataFrame:
        return staging.public_laps(self.stg_laps_work)

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.stage_results(self.raw_results)

    @cached_property
    def int_track_status(self) -> DataFrame:
        return staging.track_status_flags(self.stg_laps)

    @cached_property
    def dim_season_drivers_teams(self) -> DataFrame:
        return marts.season_drivers_teams(self.stg_results)

    @cached_property
    def fct_laps_work(self) -> DataFrame:
        return marts.lap_facts(self.stg_laps_work, self.dim_season_drivers_teams)

    @cached_property
    def fct_laps(self) -> DataFrame:
        return marts.public_lap_facts(self.fct_laps_work)

    @cached_property
    def fct_results(self) -> DataFrame:
        return marts.result_facts(self.stg_results, self.dim_season_drivers_teams)

    @cached_property
    def tyre_work(self) -> DataFrame:
        return reports.tyre_degradation(self.fct_laps_work, self.fct_results)

    @cached_property
    def rpt_tyre_degradation(self) -> DataFrame:
        return self.tyre_work.select(*reports.TYRE_COLUMNS)

    @cached_property
    def pit_work(self) -> DataFrame:
        return reports.pit_efficiency(self.fct_laps_work)

    @cached_property
    def rpt_pit_efficiency(self) -> DataFrame:
        return self.pit_work.select(*reports.PIT_COLUMNS)

    @cached_property
    def rpt_race_result_vs_pace(self) -> DataFrame:
        return reports.result_vs_pace(self.fct_results, self.tyre_work, self.pit_work)

    def model(self, name: str) -> DataFrame:
        """A model by its published name."""
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MODEL_NAMES = [
    "stg_laps", "stg_results", "int_track_status", "dim_season_drivers_teams",
    "fct_laps", "fct_results", "rpt_tyre_degradation", "rpt_pit_efficiency",
    "rpt_race_result_vs_pace",
]


def models(spark: SparkSession, root: str) -> Models:
    return Models.from_landing(spark, root)


def stg_laps(spark: SparkSession, root: str) -> DataFrame:
    """Staged laps: one row per stored lap with an id, 32 typed columns."""
    return models(spark, root).stg_laps


def stg_results(spark: SparkSession, root: str) -> DataFrame:
    """Staged results: one row per stored result with an id, 24 typed columns."""
    return models(spark, root).stg_results


def int_track_status(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct track status string decoded into its flags."""
    return models(spark, root).int_track_status


def dim_season_drivers_teams(spark: SparkSession, root: str) -> DataFrame:
    """The season driver-team dimension."""
    return models(spark, root).dim_season_drivers_teams


def fct_laps(spark: SparkSession, root: str) -> DataFrame:
    """Lap facts with the dimension key and the clear-track flag."""
    return models(spark, root).fct_laps


def fct_results(spark: SparkSession, root: str) -> DataFrame:
    """Result facts with the dimension key and outcome columns."""
    return models(spark, root).fct_results


def rpt_tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Lap-to-lap slowdown between consecutive clean laps on one tyre set."""
    return models(spark, root).rpt_tyre_degradation


def rpt_pit_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Pit stop lengths, paired with the previous pit lap and flagged."""
    return models(spark, root).rpt_pit_efficiency


def rpt_race_result_vs_pace(spark: SparkSession, root: str) -> DataFrame:
    """Results beside their per-compound pace and whole-race pit figures."""
    return models(spark, root).rpt_race_result_vs_pace
