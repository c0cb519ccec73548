"""Analyses over the models: degradation, pit time, results and standings.

Each function takes model DataFrames and returns an aggregate. Aggregations
combine partially on each task before the shuffle, so a hot team or season
costs no more than any other group. Per-season rankings run over the already
aggregated groups, whose number is bounded by teams or drivers in a season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.models import Models, models
from pitwall.plans.staging import ENTRY_CAR


def _dim_attrs(dim: DataFrame, *cols: str) -> DataFrame:
    return dim.select("season_driver_team_key", *[F.col(c).alias(f"dim_{c}") for c in cols])


def with_dimension(df: DataFrame, dim: DataFrame, *cols: str) -> DataFrame:
    """Inner join on the season driver-team key, adding ``dim_<col>`` columns.

    A row matching two dimension rows appears once for each.
    """
    return df.join(_dim_attrs(dim, *cols), "season_driver_team_key", "inner")


def rank_in_year(value: str) -> Column:
    """1 + number of groups of the same year with a larger value; ties share a
    rank and a NULL value ranks first, as no group exceeds it."""
    r = F.rank().over(Window.partitionBy("year").orderBy(F.col(value).desc_nulls_last()))
    return F.when(F.col(value).isNull(), F.lit(1)).otherwise(r).cast("long")


# Degradation ---------------------------------------------------------------

def degradation_curve_of(tyre: DataFrame) -> DataFrame:
    """Clean-lap count and mean slowdown per season, compound and tyre age."""
    return tyre.groupBy("year", "compound", "tyre_life_in_laps").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("slowed_down_by_seconds").alias("avg_slowdown_seconds"),
    )


def team_compound_degradation_of(tyre: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean and maximum slowdown per season, team name and compound."""
    return (
        with_dimension(tyre, dim, "team_name")
        .groupBy("year", F.col("dim_team_name").alias("team_name"), "compound")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("slowed_down_by_seconds").alias("avg_slowdown_seconds"),
            F.max("slowed_down_by_seconds").alias("max_slowdown_seconds"),
        )
    )


CLIFF_SECONDS = 0.2
CLIFF_MIN_LAPS = 5


def tyre_life_cliff_of(tyre: DataFrame, threshold: float = CLIFF_SECONDS,
                       min_laps: int = CLIFF_MIN_LAPS) -> DataFrame:
    """Per season and compound, the first tyre age at which the mean lap-to-lap
    slowdown exceeds ``threshold`` seconds, counting only ages with at least
    ``min_laps`` clean-lap pairs; compounds that never cross it are left out.
    """
    curve = degradation_curve_of(tyre).where(
        (F.col("laps") >= min_laps) & (F.col("avg_slowdown_seconds") > threshold)
        & F.col("tyre_life_in_laps").isNotNull())
    first = curve.groupBy("year", "compound").agg(
        F.min(F.struct("tyre_life_in_laps", "avg_slowdown_seconds", "laps")).alias("c"))
    return first.select("year", "compound", F.col("c.tyre_life_in_laps").alias("cliff_tyre_age"),
                        F.col("c.avg_slowdown_seconds").alias("avg_slowdown_seconds"),
                        F.col("c.laps").alias("laps"))


def teammate_pace_gap_of(fct_laps: DataFrame, dim: DataFrame) -> DataFrame:
    """Per race and team name, the gap in mean clean-lap time between the
    team's fastest and slowest car, for teams with at least two timed cars."""
    clean = with_dimension(
        fct_laps.where(
            (F.col("is_only_clear_track") == F.lit(True))
            & F.col("pit_in_time_seconds").isNull() & F.col("pit_out_time_seconds").isNull()
            & F.col("lap_time_seconds").isNotNull()
        ),
        dim, "team_name",
    )
    per_car = clean.groupBy("year", "event_id_within_year", "dim_team_name", "driver_number").agg(
        F.avg("lap_time_seconds").alias("mean_lap"))
    return (
        per_car.groupBy("year", "event_id_within_year", F.col("dim_team_name").alias("team_name"))
        .agg(F.count(F.lit(1)).alias("cars"),
             F.min("mean_lap").alias("fastest_car_mean_seconds"),
             F.max("mean_lap").alias("slowest_car_mean_seconds"))
        .where(F.col("cars") >= 2)
        .withColumn("gap_seconds", F.col("slowest_car_mean_seconds") - F.col("fastest_car_mean_seconds"))
    )


# Pit stops -------------------------------------------------------------------

def valid_stops(pit: DataFrame) -> DataFrame:
    return pit.where(F.col("is_valid_pit_efficiency_event"))


def pit_leaderboard_of(pit: DataFrame, dim: DataFrame, by: str) -> DataFrame:
    """Valid stops per season and team name or driver id, ranked by total time."""
    grouped = (
        with_dimension(valid_stops(pit), dim, by)
        .groupBy("year", F.col(f"dim_{by}").alias(by))
        .agg(
            F.count(F.lit(1)).alias("valid_stops"),
            F.avg("pit_length_seconds").alias("avg_pit_seconds"),
            F.sum("pit_length_seconds").alias("total_pit_seconds"),
        )
    )
    return grouped.withColumn("rank_in_year", rank_in_year("total_pit_seconds"))


def pit_time_by_track_status_of(pit: DataFrame) -> DataFrame:
    """Measured stops grouped by the status that ended the previous pit lap."""
    valid = F.col("is_valid_pit_efficiency_event")
    return (
        pit.where(F.col("pit_length_seconds").isNotNull())
        .groupBy("year", "previous_lap_final_track_status")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.count_if(valid).alias("valid_stops"),
            F.avg("pit_length_seconds").alias("avg_pit_seconds"),
            F.max("pit_length_seconds").alias("max_pit_seconds"),
            F.avg(F.when(valid, F.col("pit_length_seconds"))).alias("avg_valid_pit_seconds"),
        )
    )


# Results against pace ------------------------------------------------------

def results_collapsed(pace: DataFrame) -> DataFrame:
    """One row per result of the result-vs-pace report.

    The per-compound rows are folded back: degradation becomes the mean over
    compounds weighted by clean laps used; pit figures, positions and points are
    the same on every row of a result.
    """
    used = F.col("number_of_clear_laps_used")
    weighted = F.sum(F.col("avg_lap_degradation_seconds") * used) / F.sum(
        F.when(F.col("avg_lap_degradation_seconds").isNotNull(), used)
    )
    clear_time = F.sum(F.col("avg_clear_lap_time_seconds") * used) / F.sum(
        F.when(F.col("avg_clear_lap_time_seconds").isNotNull(), used)
    )
    return pace.groupBy("result_id").agg(
        F.max("year").alias("year"),
        F.max("event_id_within_year").alias("event_id_within_year"),
        F.max("driver_number").alias("driver_number"),
        F.max("finishing_position").alias("finishing_position"),
        F.max("grid_position").alias("grid_position"),
        F.max("points").alias("points"),
        weighted.alias("degradation"),
        clear_time.alias("clear_lap_time"),
        F.max("number_of_valid_pit_events").alias("number_of_valid_pit_events"),
        F.max("total_valid_pit_length_seconds").alias("total_valid_pit_length_seconds"),
    )


def pace_by_finish_of(pace: DataFrame) -> DataFrame:
    """Mean degradation and pit time per season and finishing position."""
    return results_collapsed(pace).groupBy("year", "finishing_position").agg(
        F.count_distinct("result_id").alias("results"),
        F.avg("degradation").alias("avg_lap_degradation_seconds"),
        F.avg("total_valid_pit_length_seconds").alias("avg_total_pit_seconds"),
    )


def positions_gained_by_stops_of(pace: DataFrame) -> DataFrame:
    """Places gained from grid to finish per season and number of valid stops."""
    r = results_collapsed(pace)
    gained = F.when(
        F.col("grid_position").isNotNull() & F.col("finishing_position").isNotNull()
        & (F.col("grid_position") > 0),
        (F.col("grid_position") - F.col("finishing_position")).cast("double"),
    )
    return r.groupBy("year", "number_of_valid_pit_events").agg(
        F.count_distinct("result_id").alias("results"),
        F.avg(gained).alias("avg_positions_gained"),
        F.avg("total_valid_pit_length_seconds").alias("avg_total_pit_seconds"),
    )


def _guarded_corr(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count(xs)
    corr = F.when(
        (n >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0), F.corr(xs, ys)
    )
    return n, corr


def results_pace_correlation_of(pace: DataFrame) -> DataFrame:
    """Per season, Pearson correlation of finishing position with degradation
    and with total valid pit time, over results where both are present."""
    r = results_collapsed(pace)
    n_deg, c_deg = _guarded_corr(F.col("finishing_position"), F.col("degradation"))
    n_pit, c_pit = _guarded_corr(F.col("finishing_position"), F.col("total_valid_pit_length_seconds"))
    return r.groupBy("year").agg(
        n_deg.alias("n_degradation"), c_deg.alias("corr_position_degradation"),
        n_pit.alias("n_pit"), c_pit.alias("corr_position_pit_total"),
    )


# Season summaries ------------------------------------------------------------

def season_summary_of(ms: Models, by: str) -> DataFrame:
    """Races, finishes, points, valid stops and mean degradation per season and
    driver id or team name of the dimension.

    Each input is joined to the dimension and aggregated on its own, then the
    three partial rows of a group are combined; a group missing from an input
    gets 0 counts and NULL sums and means.
    """
    dim = ms.dim_season_drivers_teams
    key = F.col(f"dim_{by}").alias(by)

    res = with_dimension(ms.fct_results, dim, by)
    per_result = res.groupBy("year", key, "result_id").agg(
        F.max("event_id_within_year").alias("event_id_within_year"),
        F.max(F.col("has_finished_status").cast("int")).alias("finished"),
        F.max("points").alias("points"),
    )
    races = res.groupBy("year", key).agg(F.count_distinct("event_id_within_year").alias("races"))
    results_part = per_result.groupBy("year", by).agg(
        F.count_if(F.col("finished") == 1).alias("finishes"),
        F.sum("points").alias("points"),
    ).select("year", by, F.lit(None).cast("long").alias("races"), "finishes", "points",
             *_nulls("valid_stops", "total_pit_seconds", "deg_sum", "deg_n"))
    races_part = races.select("year", by, "races", *_nulls("finishes", "points", "valid_stops",
                                                            "total_pit_seconds", "deg_sum", "deg_n"))
    pit = with_dimension(ms.rpt_pit_efficiency, dim, by)
    valid_len = F.when(F.col("is_valid_pit_efficiency_event"), F.col("pit_length_seconds"))
    pit_part = pit.groupBy("year", key).agg(
        F.count_if(F.col("is_valid_pit_efficiency_event")).alias("valid_stops"),
        F.sum(valid_len).alias("total_pit_seconds"),
    ).select("year", by, *_nulls("races", "finishes", "points"), "valid_stops",
             "total_pit_seconds", *_nulls("deg_sum", "deg_n"))
    tyre = with_dimension(ms.rpt_tyre_degradation, dim, by)
    tyre_part = tyre.groupBy("year", key).agg(
        F.sum("slowed_down_by_seconds").alias("deg_sum"),
        F.count("slowed_down_by_seconds").alias("deg_n"),
    ).select("year", by, *_nulls("races", "finishes", "points", "valid_stops",
                                 "total_pit_seconds"), "deg_sum", "deg_n")
    parts = races_part.unionByName(results_part).unionByName(pit_part).unionByName(tyre_part)
    return parts.groupBy("year", by).agg(
        F.coalesce(F.sum("races"), F.lit(0)).cast("long").alias("races"),
        F.coalesce(F.sum("finishes"), F.lit(0)).cast("long").alias("finishes"),
        F.sum("points").alias("points"),
        F.coalesce(F.sum("valid_stops"), F.lit(0)).cast("long").alias("valid_stops"),
        F.sum("total_pit_seconds").alias("total_pit_seconds"),
        (F.sum("deg_sum") / F.sum("deg_n")).alias("avg_lap_degradation_seconds"),
    )


_NULL_TYPES = {
    "races": "long", "finishes": "long", "points": "double", "valid_stops": "long",
    "total_pit_seconds": "double", "deg_sum": "double", "deg_n": "long",
}


def _nulls(*names: str) -> list[Column]:
    return [F.lit(None).cast(_NULL_TYPES[n]).alias(n) for n in names]


def season_points_standings_of(stg_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and driver id; each result key once, under its greatest driver id."""
    per_key = stg_results.groupBy("year", "event_id_within_year", "driver_number").agg(
        F.max("driver_id").alias("driver_id"), F.max("points").alias("points"),
        F.max("classified_position").alias("classified_position"))
    standings = per_key.groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("classified_position") == F.lit("1")).alias("wins"),
        F.sum("points").alias("points"),
    )
    return standings.withColumn("rank_in_year", rank_in_year("points")).select(
        "year", "driver_id", "results", "wins", "points", "rank_in_year")


def retirement_reasons_of(fct_results: DataFrame, dim: DataFrame) -> DataFrame:
    """Entries that did not finish, per season, team id and status text."""
    out = with_dimension(fct_results, dim, "team_id").where(
        ~F.col("has_finished_status") & F.col("not_classified_reason").isNotNull()
    )
    return out.groupBy("year", F.col("dim_team_id").alias("team_id"), "race_status").agg(
        F.count_distinct("result_id").alias("entries"))


# Laps and stints ---------------------------------------------------------------

def _stint_keys(df: DataFrame) -> list[str]:
    extra = [ENTRY_CAR] if ENTRY_CAR in df.columns else []
    return ["year", "event_id_within_year", "driver_number", *extra, "stint_nr"]


def is_clean_staged_lap() -> Column:
    """A staged lap run only under a clear track, off the pit lane, with a lap
    time and a tyre life."""
    return (
        (F.col("track_status_concat") == F.lit("1"))
        & F.col("pit_in_time_seconds").isNull()
        & F.col("pit_out_time_seconds").isNull()
        & F.col("lap_time_seconds").isNotNull()
        & F.col("tyre_life_in_laps").isNotNull()
    )


def _mode_compound(counts: Column) -> Column:
    """Most frequent non-NULL compound, ties to the smallest text, from
    (count, compound) rows; as an aggregate over those rows."""
    best = F.min(F.when(F.col("compound").isNotNull(), F.struct((-counts).alias("n"), F.col("compound"))))
    return best.getField("compound")


def stint_summary_of(stg: DataFrame) -> DataFrame:
    """One row per stint: main compound, lap range, lap counts, tyre ages and
    mean clean-lap time. Counts per compound are taken first, then folded per
    stint, so both aggregates reuse the laps' entry partitioning."""
    keys = _stint_keys(stg)
    clean = is_clean_staged_lap()
    per_compound = stg.groupBy(*keys, "compound").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count_if(clean).alias("clean_laps"),
        F.min("tyre_life_in_laps").alias("start_tyre_life"),
        F.max("tyre_life_in_laps").alias("end_tyre_life"),
        F.sum(F.when(clean, F.col("lap_time_seconds"))).alias("clean_sum"),
    )
    return per_compound.groupBy(*keys).agg(
        _mode_compound(F.col("n")).alias("compound"),
        F.min("first_lap").alias("first_lap"),
        F.max("last_lap").alias("last_lap"),
        F.sum("n").alias("laps"),
        F.sum("clean_laps").alias("clean_laps"),
        F.min("start_tyre_life").alias("start_tyre_life"),
        F.max("end_tyre_life").alias("end_tyre_life"),
        (F.sum("clean_sum") / F.sum("clean_laps")).alias("mean_clean_lap_seconds"),
    ).select("year", "event_id_within_year", "driver_number", "stint_nr", "compound",
             "first_lap", "last_lap", F.col("laps").cast("long").alias("laps"),
             F.col("clean_laps").cast("long").alias("clean_laps"), "start_tyre_life",
             "end_tyre_life", "mean_clean_lap_seconds")


def stint_degradation_slope_of(stg: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of clean lap time on tyre age per stint
    with at least three clean laps over at least two tyre ages.

    The compound count of each lap is a window over the stint and compound,
    so the fit, the counts and the main compound come from one aggregate per
    stint; both steps group by supersets of the laps' entry partitioning.
    """
    keys = _stint_keys(stg)
    clean = stg.where(is_clean_staged_lap())
    x, y = F.col("tyre_life_in_laps").cast("double"), F.col("lap_time_seconds")
    per_compound = F.count(F.lit(1)).over(Window.partitionBy(*keys, "compound"))
    fitted = clean.withColumn("n", per_compound).groupBy(*keys).agg(
        _mode_compound(F.col("n")).alias("compound"),
        F.count(F.lit(1)).alias("clean_laps"),
        F.min("tyre_life_in_laps").alias("lo"), F.max("tyre_life_in_laps").alias("hi"),
        F.regr_slope(y, x).alias("slope_seconds_per_lap"),
        F.regr_intercept(y, x).alias("intercept_seconds"),
    )
    return (
        fitted.where((F.col("clean_laps") >= 3) & (F.col("lo") < F.col("hi")))
        .select("year", "event_id_within_year", "driver_number", "stint_nr", "compound",
                "clean_laps", "slope_seconds_per_lap", "intercept_seconds")
    )


def stint_length_by_compound_of(stints: DataFrame) -> DataFrame:
    return stints.groupBy("year", "compound").agg(
        F.count(F.lit(1)).alias("stints"),
        F.avg("laps").alias("avg_stint_laps"),
        F.max("laps").alias("max_stint_laps"),
    )


def compound_usage_by_season_of(stg: DataFrame) -> DataFrame:
    """Laps, share of the season's laps and entries per season and compound."""
    per = stg.groupBy("year", "compound").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct(F.struct("event_id_within_year", "driver_number")).alias("entries"),
    )
    total = F.sum("laps").over(Window.partitionBy("year"))
    return per.select("year", "compound", "laps", (F.col("laps") / total).alias("share_of_year"), "entries")


def track_status_lap_share_of(stg: DataFrame) -> DataFrame:
    """Per race, laps run clear only, under yellow, safety car, VSC or red flag."""
    s = F.col("track_status_concat")
    return stg.groupBy("year", "event_id_within_year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(s == F.lit("1")).alias("clear_only_laps"),
        F.count_if(F.instr(s, "2") > 0).alias("yellow_laps"),
        F.count_if(F.instr(s, "4") > 0).alias("safety_car_laps"),
        F.count_if(F.instr(s, "6") > 0).alias("vsc_laps"),
        F.count_if(F.instr(s, "5") > 0).alias("red_flag_laps"),
        F.count_if(s.isNull() | (s == F.lit(""))).alias("null_status_laps"),
    )


def fastest_laps_per_race_of(stg: DataFrame, top: int = 3) -> DataFrame:
    """The fastest accurate timed laps of each race, ties kept.

    A lap counts once per car and lap number at its smallest time. The rank
    filter lets Spark keep only the leading rows of each race on every task
    before the shuffle, so no race is ever gathered whole.
    """
    timed = stg.where(
        F.col("lap_time_seconds").isNotNull()
        & (F.col("is_accurate") == F.lit(True))
        & ~F.coalesce(F.col("is_fastf1_generated"), F.lit(False))
    )
    laps = timed.groupBy("year", "event_id_within_year", "driver_number", "lap_number").agg(
        F.min("lap_time_seconds").alias("lap_time_seconds"))
    w = Window.partitionBy("year", "event_id_within_year").orderBy("lap_time_seconds")
    return (
        laps.withColumn("rank_in_race", F.rank().over(w).cast("long"))
        .where(F.col("rank_in_race") <= top)
    )


def lap_count_mismatches_of(stg_results: DataFrame, stg_laps: DataFrame) -> DataFrame:
    """Entries whose classified lap count differs from the distinct timed laps."""
    timed = (
        stg_laps.where(~F.coalesce(F.col("is_fastf1_generated"), F.lit(False)))
        .groupBy("year", "event_id_within_year", "driver_number")
        .agg(F.count_distinct("lap_number").alias("timed_laps"))
    )
    entries = (
        stg_results.where(F.col("driver_number").isNotNull())
        .select("year", "event_id_within_year", "driver_number", "completed_laps").distinct()
    )
    out = entries.join(timed, ["year", "event_id_within_year", "driver_number"], "left").select(
        "year", "event_id_within_year", "driver_number", "completed_laps",
        F.coalesce(F.col("timed_laps"), F.lit(0)).cast("long").alias("timed_laps"),
    )
    return out.where(F.col("completed_laps").isNull() | (F.col("completed_laps") != F.col("timed_laps")))


def race_strategies_of(stints: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Tyre strategies per season: each entry's stints' main compounds in stint
    order (``?`` for a stint without one), joined with '-', with the number of
    entries that ran it, its stops and their mean finishing position.

    An entry's list has one element per stint, so it stays small whatever the
    data size; stints without a number are left out.
    """
    per_entry = (
        stints.where(F.col("stint_nr").isNotNull() & F.col("driver_number").isNotNull())
        .groupBy("year", "event_id_within_year", "driver_number")
        .agg(F.array_sort(F.collect_list(F.struct("stint_nr", F.coalesce(F.col("compound"), F.lit("?"))
                                                   .alias("c")))).alias("s"))
        .select("year", "event_id_within_year", "driver_number",
                F.array_join(F.transform("s", lambda x: x["c"]), "-").alias("strategy"),
                (F.size("s") - 1).alias("stops"))
    )
    finish = stg_results.where(F.col("driver_number").isNotNull()).groupBy(
        "year", "event_id_within_year", "driver_number").agg(
        F.max("finishing_position").alias("finishing_position"))
    joined = per_entry.join(finish, ["year", "event_id_within_year", "driver_number"], "left")
    return joined.groupBy("year", "strategy").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("stops").alias("stops"),
        F.avg("finishing_position").alias("avg_finishing_position"),
    )


# Approximate summaries -------------------------------------------------------------

QUANTILE_ACCURACY = 10000


def pit_length_quantiles_approx_of(pit: DataFrame) -> DataFrame:
    q = F.percentile_approx("pit_length_seconds", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return valid_stops(pit).groupBy("year").agg(F.count(F.lit(1)).alias("stops"), q.alias("q")).select(
        "year", "stops", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def degradation_quantiles_approx_of(tyre: DataFrame) -> DataFrame:
    q = F.percentile_approx("slowed_down_by_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return tyre.groupBy("year", "compound").agg(F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        "year", "compound", "laps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_drivers_approx_of(stg_results: DataFrame) -> DataFrame:
    return stg_results.groupBy("year").agg(
        F.approx_count_distinct("driver_id", 0.01).alias("drivers"),
        F.approx_count_distinct("team_id", 0.01).alias("teams"),
    )


# Jobs of (spark, landing root) ----------------------------------------------------------

def degradation_curve(spark, root):
    """Tyre degradation curve per season, compound and tyre age."""
    return degradation_curve_of(models(spark, root).rpt_tyre_degradation)


def tyre_life_cliff(spark, root):
    """First tyre age per season and compound where mean slowdown exceeds 0.2 s."""
    return tyre_life_cliff_of(models(spark, root).rpt_tyre_degradation)


def teammate_pace_gap(spark, root):
    """Clean-lap pace gap between team-mates in each race."""
    ms = models(spark, root)
    return teammate_pace_gap_of(ms.fct_laps, ms.dim_season_drivers_teams)


def race_strategies(spark, root):
    """Tyre strategies per season with their use and mean finishing position."""
    ms = models(spark, root)
    return race_strategies_of(stint_summary_of(ms.stg_laps_work), ms.stg_results)


def team_compound_degradation(spark, root):
    """Mean lap-to-lap slowdown per season, team and compound."""
    ms = models(spark, root)
    return team_compound_degradation_of(ms.rpt_tyre_degradation, ms.dim_season_drivers_teams)


def pit_leaderboard_team(spark, root):
    """Teams ranked each season by total time in valid pit stops."""
    ms = models(spark, root)
    return pit_leaderboard_of(ms.rpt_pit_efficiency, ms.dim_season_drivers_teams, "team_name")


def pit_leaderboard_driver(spark, root):
    """Drivers ranked each season by total time in valid pit stops."""
    ms = models(spark, root)
    return pit_leaderboard_of(ms.rpt_pit_efficiency, ms.dim_season_drivers_teams, "driver_id")


def pit_time_by_track_status(spark, root):
    """Pit stop lengths by the track status ending the previous pit lap."""
    return pit_time_by_track_status_of(models(spark, root).rpt_pit_efficiency)


def pace_by_finish(spark, root):
    """Mean degradation and pit time per season and finishing position."""
    return pace_by_finish_of(models(spark, root).rpt_race_result_vs_pace)


def positions_gained_by_stops(spark, root):
    """Places gained from grid to finish by number of valid stops."""
    return positions_gained_by_stops_of(models(spark, root).rpt_race_result_vs_pace)


def results_pace_correlation(spark, root):
    """Per-season correlations of finishing position with degradation and pit time."""
    return results_pace_correlation_of(models(spark, root).rpt_race_result_vs_pace)


def driver_season_summary(spark, root):
    """Season summary per driver id."""
    return season_summary_of(models(spark, root), "driver_id")


def team_season_summary(spark, root):
    """Season summary per team name."""
    return season_summary_of(models(spark, root), "team_name")


def season_points_standings(spark, root):
    """Championship table per season: points, wins and rank per driver id."""
    return season_points_standings_of(models(spark, root).stg_results)


def retirement_reasons(spark, root):
    """Counts of non-finishing statuses per season and team id."""
    ms = models(spark, root)
    return retirement_reasons_of(ms.fct_results, ms.dim_season_drivers_teams)


def stint_summary(spark, root):
    """One summary row per stint."""
    return stint_summary_of(models(spark, root).stg_laps_work)


def stint_degradation_slope(spark, root):
    """Fitted degradation slope per stint."""
    return stint_degradation_slope_of(models(spark, root).stg_laps_work)


def stint_length_by_compound(spark, root):
    """Typical stint length per season and compound."""
    return stint_length_by_compound_of(stint_summary(spark, root))


def compound_usage_by_season(spark, root):
    """Tyre compound use per season."""
    return compound_usage_by_season_of(models(spark, root).stg_laps)


def track_status_lap_share(spark, root):
    """Laps per race under each track condition."""
    return track_status_lap_share_of(models(spark, root).stg_laps)


def fastest_laps_per_race(spark, root):
    """Top three fastest accurate laps of each race, ties kept."""
    return fastest_laps_per_race_of(models(spark, root).stg_laps)


def lap_count_mismatches(spark, root):
    """Entries whose classified lap count disagrees with the laps timed."""
    ms = models(spark, root)
    return lap_count_mismatches_of(ms.stg_results, ms.stg_laps)


def pit_length_quantiles_approx(spark, root):
    """Approximate 10th, 50th and 90th percentiles of valid pit-stop length."""
    return pit_length_quantiles_approx_of(models(spark, root).rpt_pit_efficiency)


def degradation_quantiles_approx(spark, root):
    """Approximate median and 90th percentile of slowdown per season and compound."""
    return degradation_quantiles_approx_of(models(spark, root).rpt_tyre_degradation)


def distinct_drivers_approx(spark, root):
    """Approximate distinct drivers and teams per season."""
    return distinct_drivers_approx_of(models(spark, root).stg_results)

