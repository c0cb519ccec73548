"""Key checks on the models: unique, not NULL and relationship to the dimension.

Each check has a form that returns the offending rows, for inspection, and a
count used by the report. The report declares the 25 checks of the published
models as data and computes all checks of one model together: one pass for
its NULL counts, one aggregation per uniqueness check and one anti join per
relationship check, combined with ``unionByName`` into rows of
(model, column_name, check_name, failures).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"

DIMENSION = "dim_season_drivers_teams"
TEAM_KEY = "season_driver_team_key"

# The declared checks, in dependency order of their models.
CHECKS: list[tuple[str, str, str]] = [
    ("stg_laps", "lap_id", UNIQUE),
    ("stg_laps", "lap_id", NOT_NULL),
    ("stg_results", "result_id", UNIQUE),
    ("stg_results", "result_id", NOT_NULL),
    (DIMENSION, TEAM_KEY, UNIQUE),
    (DIMENSION, TEAM_KEY, NOT_NULL),
    ("fct_laps", "lap_id", UNIQUE),
    ("fct_laps", "lap_id", NOT_NULL),
    ("fct_laps", TEAM_KEY, NOT_NULL),
    ("fct_laps", TEAM_KEY, RELATIONSHIPS),
    ("fct_results", "result_id", UNIQUE),
    ("fct_results", "result_id", NOT_NULL),
    ("fct_results", TEAM_KEY, NOT_NULL),
    ("fct_results", TEAM_KEY, RELATIONSHIPS),
    ("rpt_tyre_degradation", "lap_id", UNIQUE),
    ("rpt_tyre_degradation", "lap_id", NOT_NULL),
    ("rpt_tyre_degradation", TEAM_KEY, NOT_NULL),
    ("rpt_tyre_degradation", TEAM_KEY, RELATIONSHIPS),
    ("rpt_pit_efficiency", "lap_id", UNIQUE),
    ("rpt_pit_efficiency", "lap_id", NOT_NULL),
    ("rpt_pit_efficiency", TEAM_KEY, NOT_NULL),
    ("rpt_pit_efficiency", TEAM_KEY, RELATIONSHIPS),
    ("rpt_race_result_vs_pace", "result_id", NOT_NULL),
    ("rpt_race_result_vs_pace", TEAM_KEY, NOT_NULL),
    ("rpt_race_result_vs_pace", TEAM_KEY, RELATIONSHIPS),
]

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures"]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def model_checks(model: str, df: DataFrame, dimension: DataFrame | None,
                 checks: list[tuple[str, str, str]] = CHECKS) -> DataFrame | None:
    """All declared checks of one model as report rows, in one pass.

    The model is left-joined to the distinct dimension keys (a broadcast while
    the dimension is small) to flag orphans, grouped once by the column under
    a uniqueness check, and folded into one row of counts, which is then
    unpivoted into report rows. A hot id value is combined on each task
    before the shuffle, like any other aggregate.
    """
    mine = [(c, k) for m, c, k in checks if m == model]
    if not mine:
        return None
    unique = [c for c, k in mine if k == UNIQUE]
    nulls = [c for c, k in mine if k == NOT_NULL]
    related = [c for c, k in mine if k == RELATIONSHIPS]
    if len(unique) > 1 or any(c != TEAM_KEY for c in related):
        raise ValueError(f"unsupported checks for {model}")
    x = df.select(*dict.fromkeys(unique + nulls + related))
    flags = {f"null_{c}": F.col(c).isNull() for c in nulls}
    if related:
        if dimension is None:
            raise ValueError("relationship checks need the dimension")
        keys = dimension.select(TEAM_KEY).where(F.col(TEAM_KEY).isNotNull()).distinct() \
            .withColumn("_in_dimension", F.lit(True))
        x = x.join(keys, TEAM_KEY, "left")
        flags[f"orphan_{TEAM_KEY}"] = F.col(TEAM_KEY).isNotNull() & F.col("_in_dimension").isNull()
    counts = [F.count_if(cond).alias(name) for name, cond in flags.items()]
    if unique:
        u = unique[0]
        per_id = x.groupBy(u).agg(F.count(F.lit(1)).alias("_n"), *counts)
        totals = per_id.agg(
            F.count_if(F.col(u).isNotNull() & (F.col("_n") > 1)).alias(f"dup_{u}"),
            *[F.sum(name).alias(name) for name in flags],
        )
    else:
        totals = x.agg(*counts)
    names = {UNIQUE: "dup_", NOT_NULL: "null_", RELATIONSHIPS: "orphan_"}
    pieces = ", ".join(f"'{c}', '{k}', CAST(`{names[k]}{c}` AS BIGINT)" for c, k in mine)
    return totals.selectExpr(f"stack({len(mine)}, {pieces}) AS (column_name, check_name, failures)") \
        .select(F.lit(model).alias("model"), "column_name", "check_name",
                F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def quality_report_of(tables: Mapping[str, DataFrame], checks=CHECKS) -> DataFrame:
    """Failure counts of every declared check over the given model tables."""
    dimension = tables[DIMENSION]
    out = None
    for model in dict.fromkeys(m for m, _, _ in checks):
        rows = model_checks(model, tables[model], dimension, checks)
        out = rows if out is None else out.unionByName(rows)
    return out
