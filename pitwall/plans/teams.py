"""Who is who across seasons: teams under several names, and drivers rated apart from their cars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.plans.models import models
from pitwall.plans.tyre_fits import staged_clean_laps
from pitwall.schemas import ENTRY, RACE

_ID, _NAME = "0", "1"  # mark team ids and names; ids sort first


def filled(text: str) -> Column:
    """The text, or NULL where it is empty or only spaces."""
    return F.when(F.trim(text) != "", F.col(text))


def identify_teams(stg_results: DataFrame) -> DataFrame:
    """Each pair of team id and name with the team it belongs to over all seasons.

    Pairs that share an id or a name are one team, also through a chain of other
    pairs. The team is called by its first id in text order, or its first name.
    Blank ids and names link nothing.
    """
    pairs = (stg_results.groupBy("team_id", "team_name")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_distinct("result_id").alias("results"))
             .withColumns({"by_id": F.concat(F.lit(_ID), filled("team_id")), "by_name": F.concat(F.lit(_NAME), filled("team_name"))}).checkpoint())
    teams = connected_components(pairs.select("by_id", "by_name")).withColumnRenamed("node", "key")
    team = F.substring(F.coalesce("component", "key"), 2, 2**31 - 1)
    return (pairs.withColumn("key", F.coalesce("by_id", "by_name")).join(teams, "key", "left")
            .select("team_id", "team_name", team.alias("team"), "first_year", "last_year", "results"))


def comparisons(stg_laps: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Pairs of drivers with how often they raced in one team, and the sum of their pace gaps in percent."""
    pace = staged_clean_laps(stg_laps).groupBy(*ENTRY).agg(F.avg("lap_time_seconds").alias("pace"))
    names = stg_results.groupBy(*ENTRY).agg(F.min(filled("driver_id")).alias("driver_id"), F.min(filled("team_name")).alias("team_name"))
    entries = pace.join(names, ENTRY).where("driver_id IS NOT NULL AND team_name IS NOT NULL")
    x, y = entries.alias("x"), entries.alias("y")
    gap = 200 * (F.col("x.pace") - F.col("y.pace")) / (F.col("x.pace") + F.col("y.pace"))
    return (x.join(y, [*RACE, "team_name"]).where("x.driver_id < y.driver_id")
            .groupBy(F.col("x.driver_id").alias("a"), F.col("y.driver_id").alias("b")).agg(F.count("*").alias("n"), F.sum(gap).alias("gap")))


def solve_ratings(a: np.ndarray, b: np.ndarray, n: np.ndarray, gap: np.ndarray, drivers: int) -> np.ndarray:
    """Ratings that minimise the squared errors of all gaps and sum to 0, by conjugate gradients.

    Drivers ``a`` and ``b`` (numbers from 0) met ``n`` times with the summed
    ``gap``; the pairs connect all drivers.
    """
    def spread(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bincount(a, x, drivers) - np.bincount(b, y, drivers)
    weight = np.bincount(a, n, drivers) + np.bincount(b, n, drivers)
    ratings, left = np.zeros(drivers), spread(gap, gap)
    scaled = left / weight
    step, size = scaled, left @ scaled
    for _ in range(20 * drivers + 100):
        if size <= 1e-24 * weight.sum():
            break
        pull = n * (step[a] - step[b])
        image = spread(pull, pull)
        length = size / (step @ image)
        ratings, left = ratings + length * step, left - length * image
        scaled = left / weight
        size, before = left @ scaled, size
        step = scaled + size / before * step
    return ratings - ratings.mean()


def rate_drivers(stg_laps: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Drivers rated by their pace against team-mates, in percent; lower is faster.

    Team-mates share the car, so its pace drops out. Drivers compare with others
    through chains of team-mates; those linked so form a group. Races are summed
    up to one row for each two team-mates before a group is solved, so what one
    task holds grows with the drivers of a group, not with laps or races.
    """
    pairs = comparisons(stg_laps, stg_results).checkpoint()
    groups = connected_components(pairs.select("a", "b"))
    linked = pairs.join(groups.withColumnRenamed("node", "b"), "b").withColumnRenamed("component", "driver_group")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        numbers, names = pd.factorize(pd.concat([group["a"], group["b"]]))
        a, b = numbers[:len(group)], numbers[len(group):]
        met = np.bincount(a, group["n"], len(names)) + np.bincount(b, group["n"], len(names))
        ratings = solve_ratings(a, b, group["n"].to_numpy(float), group["gap"].to_numpy(), len(names))
        return pd.DataFrame({"driver_id": names, "driver_group": group["driver_group"].iloc[0], "comparisons": met.astype(int), "rating_percent": ratings})
    return linked.groupBy("driver_group").applyInPandas(solve, "driver_id string, driver_group string, comparisons long, rating_percent double")


# Jobs of (spark, landing root) ----------------------------------------------------------

def team_identities(spark: SparkSession, root: str) -> DataFrame:
    """Team ids and names joined to teams, so a renamed or doubly entered team counts once."""
    return identify_teams(models(spark, root).stg_results)


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers of all seasons rated by pace against their team-mates."""
    ms = models(spark, root)
    return rate_drivers(ms.stg_laps, ms.stg_results)
