"""Lines fitted to lap times: when a tyre set falls off, and the fastest tyre plan of a race.

Fits are made from sums that Spark adds up per tyre age or compound; no lap
leaves the cluster's shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.models import models
from pitwall.plans.reports import clean_laps
from pitwall.schemas import ENTRY, RACE

STINT = [*ENTRY, "stint_nr"]
_SUMS = ["n", "x", "y", "xx", "xy", "yy"]
LEAST_RESIDUAL = 0.001  # squared seconds; less is rounding


def staged_clean_laps(stg_laps: DataFrame) -> DataFrame:
    """Staged laps under a clear track, out of the pits, with a time and a tyre age."""
    return clean_laps(stg_laps.withColumn("is_only_clear_track", F.col("track_status_concat") == "1"))


def _slope(s: dict[str, Column]) -> Column:
    return (s["n"] * s["xy"] - s["x"] * s["y"]) / (s["n"] * s["xx"] - s["x"] * s["x"])


def _residual(s: dict[str, Column]) -> Column:
    """Squared residuals of the least-squares line, summed."""
    return (s["yy"] - s["y"] * s["y"] / s["n"]) - _slope(s) * (s["xy"] - s["x"] * s["y"] / s["n"])


def tyre_cliffs(stg_laps: DataFrame, ages: int = 3, penalty: float = 5.0) -> DataFrame:
    """Per stint, the tyre age from which lap times rise faster, if there is one.

    Every split of the stint's tyre ages into two lines, each of ``ages`` or more
    ages, is tried from running sums. Two lines must beat one by ``penalty``
    times the logarithm of the lap count, and the second must be steeper.
    """
    clean = staged_clean_laps(stg_laps).where("is_accurate")
    stint = Window.partitionBy(*STINT)
    y = F.col("lap_time_seconds") - F.avg("lap_time_seconds").over(stint)  # smaller numbers lose fewer digits
    points = clean.select(*STINT, F.col("tyre_life_in_laps").alias("age"), F.col("tyre_life_in_laps").cast("double").alias("x"), y.alias("y"))
    per_age = points.groupBy(*STINT, "age").agg(F.count("*").cast("double").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
                                                F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    by_age = stint.orderBy("age")
    running = per_age.select(*STINT, "age", F.row_number().over(by_age).alias("below"), F.count("*").over(stint).alias("ages"), F.lead("age").over(by_age).alias("next_age"),
                             *[F.sum(c).over(stint).alias(f"all_{c}") for c in _SUMS],
                             *[F.sum(c).over(by_age.rowsBetween(Window.unboundedPreceding, 0)).alias(f"low_{c}") for c in _SUMS])
    whole, low = ({c: F.col(f"{part}_{c}") for c in _SUMS} for part in ("all", "low"))
    high = {c: whole[c] - low[c] for c in _SUMS}
    fitted = running.where(F.col("ages") >= 2 * ages)
    split = (F.col("below") >= ages) & (F.col("ages") - F.col("below") >= ages)
    two_lines = F.greatest(_residual(low) + _residual(high), F.lit(LEAST_RESIDUAL))
    best = F.min(F.when(split, F.struct(two_lines.alias("residual"), "age", F.col("next_age").alias("cliff"),
                                        _slope(low).alias("before"), _slope(high).alias("after"))))
    stints = fitted.groupBy(*STINT).agg(F.first("all_n").alias("n"), F.first(F.greatest(_residual(whole), F.lit(LEAST_RESIDUAL))).alias("residual"), best.alias("best"))
    falls = (F.col("n") * F.log(F.col("residual") / F.col("best.residual")) > penalty * F.log("n")) & (F.col("best.after") > F.col("best.before"))
    return stints.select(*STINT, F.col("n").cast("long").alias("clean_laps"), F.when(falls, F.col("best.cliff")).alias("cliff_tyre_life"),
                         F.when(falls, F.col("best.before")).alias("slope_before"), F.when(falls, F.col("best.after")).alias("slope_after"))


def fit_race(tyres: list[dict]) -> tuple[dict[str, tuple[float, float, int]], float] | None:
    """Base time and wear of each compound, with its greatest age, and the fuel effect of a race.

    ``tyres`` holds each compound's sums over its laps of tyre age ``x``, lap
    number ``k`` and lap time ``t``. None if the laps allow several fits.
    """
    spread = covered = 0.0
    for s in tyres:
        s["vx"], s["vk"], s["c"] = (s["n"] * s[p] - s[q] * s[r] for p, q, r in (("xx", "x", "x"), ("kk", "k", "k"), ("xk", "x", "k")))
        free = s["vx"] * s["vk"] - s["c"] ** 2  # whole numbers, so zero means exactly zero
        tx, tk = s["xt"] - s["x"] * s["t"] / s["n"], s["kt"] - s["k"] * s["t"] / s["n"]
        s["tx"] = tx
        spread += free / (s["vx"] * s["n"])
        covered += tk - s["c"] / s["vx"] * tx if free else 0.0
    if not spread:
        return None
    fuel, fitted = covered / spread, {}
    for s in tyres:
        wear = (s["n"] * s["tx"] - fuel * s["c"]) / s["vx"]
        fitted[s["compound"]] = (s["t"] - wear * s["x"] - fuel * s["k"]) / s["n"], wear, s["oldest"]
    return fitted, fuel


def plan_stops(tyres: dict[str, tuple[float, float, int]], laps: int, most_stops: int) -> Iterator[tuple[int, float, list[str], list[int]]]:
    """The fastest division of ``laps`` into stints for each number of stops, without fuel and pit time.

    ``tyres`` gives base time, wear and greatest age of each compound. A stint's
    time depends on its length alone, so the best compound for each length is
    found first; then stints are added one by one.
    """
    longest = min(laps, max(t[2] for t in tyres.values()))
    names = sorted(tyres)
    length = np.arange(1, longest + 1)
    times = np.array([np.where(length <= oldest, length * base + wear * length * (length + 1) / 2, np.inf)
                      for base, wear, oldest in map(tyres.get, names)])
    choice, stint = times.argmin(axis=0), times.min(axis=0)
    best, lengths = np.full(laps + 1, np.inf), []
    best[0] = 0.0
    for stops in range(min(most_stops, laps - 1) + 1):
        padded = np.concatenate([np.full(longest, np.inf), best])
        ways = np.lib.stride_tricks.sliding_window_view(padded, longest)[:laps + 1, ::-1] + stint  # last stint of 1, 2, ... laps
        lengths.append(ways.argmin(axis=1) + 1)
        best = ways.min(axis=1)
        if np.isfinite(best[laps]):
            left, plan = laps, []
            for step in reversed(lengths):
                plan.append(int(step[left]))
                left -= plan[-1]
            yield stops, float(best[laps]), [names[choice[m - 1]] for m in reversed(plan)], plan[::-1]


def stop_plans(stg_laps: DataFrame, pit_efficiency: DataFrame) -> DataFrame:
    """Per race and number of stops, the fastest tyre plan by the race's own tyre wear, fuel effect and pit time."""
    clean = staged_clean_laps(stg_laps).where("compound IS NOT NULL").select(
        *RACE, "compound", F.col("tyre_life_in_laps").alias("x"), F.col("lap_number").alias("k"), F.col("lap_time_seconds").alias("t"))
    products = {a + b: F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("xx", "xk", "kk", "xt", "kt")}
    sums = (clean.groupBy(*RACE, "compound").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in "xkt"], *products.values(),
                                                 F.min("x").alias("youngest"), F.max("x").alias("oldest"))
            .where("youngest < oldest"))
    tyres = sums.groupBy(*RACE).agg(F.collect_list(F.struct("compound", "n", "x", "k", "t", *products, "oldest")).alias("tyres"))
    stops = (pit_efficiency.where("is_valid_pit_efficiency_event").groupBy(*ENTRY)
             .agg(F.count("*").alias("stops"), F.sum("pit_length_seconds").alias("seconds")).groupBy(*RACE)
             .agg(F.max("stops").alias("most_stops"), (F.sum("seconds") / F.sum("stops")).alias("stop_seconds")))
    races = stg_laps.groupBy(*RACE).agg(F.max("lap_number").alias("laps")).where("laps > 0").join(tyres, RACE).join(stops, RACE)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for race in batch.itertuples(index=False):
                fit = fit_race([dict(s) for s in race.tyres])
                if fit:
                    fuel = fit[1] * race.laps * (race.laps + 1) / 2
                    rows += [(race.year, race.event_id_within_year, n, seconds + fuel + n * race.stop_seconds, compounds, stints)
                             for n, seconds, compounds, stints in plan_stops(fit[0], race.laps, race.most_stops)]
            yield pd.DataFrame(rows, columns=["year", "event_id_within_year", "stops", "predicted_seconds", "compounds", "stint_laps"])
    return races.mapInPandas(plan, "year long, event_id_within_year long, stops long, predicted_seconds double, compounds array<string>, stint_laps array<long>")


# Jobs of (spark, landing root) ----------------------------------------------------------

def stint_tyre_cliffs(spark: SparkSession, root: str) -> DataFrame:
    """The tyre age at which each stint's lap times begin to rise faster."""
    return tyre_cliffs(models(spark, root).stg_laps)


def best_stop_plan(spark: SparkSession, root: str) -> DataFrame:
    """The fastest tyre plan of each race for every number of stops."""
    ms = models(spark, root)
    return stop_plans(ms.stg_laps, ms.rpt_pit_efficiency)
