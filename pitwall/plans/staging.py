"""Raw table contents and the staged views over them.

``stored_laps`` and ``stored_results`` give the rows that the append-only raw
tables hold once every landing has been loaded in turn. ``stage_laps`` and
``stage_results`` rename and type the raw columns for modelling and drop rows
without an id. ``track_status_flags`` decodes each status string once.

Lap work is hash-partitioned once by entry (year, event, car number with NULL
as ''). The first-load window, the report windows and the per-entry
aggregates all group by supersets of those columns, so Spark reuses that one
exchange instead of shuffling the laps again for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.keys import (
    lap_key_present,
    result_key_present,
    with_lap_id,
    with_result_id,
)
from pitwall.functions.values import TRACK_STATUS_CODES, status_has
from pitwall.operators.first_load import keep_first_landing
from pitwall.schemas import (
    RAW_LAP_COLUMNS,
    RAW_RESULT_COLUMNS,
    STAGED_LAP_COLUMNS,
    STAGED_RESULT_COLUMNS,
)

# Car number as it appears in the lap key: NULL written as ''.
ENTRY_CAR = "entry_car"


def entry_car(driver_number: str = "DriverNumber"):
    return F.coalesce(F.col(driver_number), F.lit(""))


def stored_laps(conformed: DataFrame) -> DataFrame:
    """Rows with an id that the raw lap table holds after all landings are loaded.

    For each lap key only the rows of its earliest landing are kept, repeats
    inside that landing included; ``loaded_at`` is that landing time. Ids are
    computed after the first-load window, on the surviving rows, so the
    hashing runs spread over the entry partitions.
    """
    keyed = conformed.where(lap_key_present())
    keyed = keyed.withColumn(ENTRY_CAR, entry_car()).repartition("year", "event_id", ENTRY_CAR)
    kept = with_lap_id(keep_first_landing(keyed, ["year", "event_id", ENTRY_CAR, "LapNumber"]))
    return kept.withColumnRenamed("landed_at", "loaded_at").select(*RAW_LAP_COLUMNS, ENTRY_CAR)


def stored_results(conformed: DataFrame) -> DataFrame:
    """Rows with an id that the raw result table holds after all landings are loaded."""
    keyed = conformed.where(result_key_present())
    kept = with_result_id(keep_first_landing(keyed, ["year", "event_id", "DriverNumber"]))
    return kept.withColumnRenamed("landed_at", "loaded_at").select(*RAW_RESULT_COLUMNS)


def stage_laps(raw: DataFrame) -> DataFrame:
    """Staged laps: 32 typed, renamed columns, rows with a lap id only.

    A raw frame produced by ``stored_laps`` carries its entry partitioning
    column along, so downstream windows can reuse the partitioning; the column
    is not part of the staged table.
    """
    cols = [F.col(raw_name).alias(name) for name, raw_name in STAGED_LAP_COLUMNS]
    extra = [F.col(ENTRY_CAR)] if ENTRY_CAR in raw.columns else []
    return raw.where(F.col("lap_id").isNotNull()).select(*cols, *extra)


def stage_results(raw: DataFrame) -> DataFrame:
    """Staged results: 24 typed, renamed columns, rows with a result id only."""
    cols = [F.col(raw_name).alias(name) for name, raw_name in STAGED_RESULT_COLUMNS]
    return raw.where(F.col("result_id").isNotNull()).select(*cols)


def public_laps(stg: DataFrame) -> DataFrame:
    """The staged lap table as published: its 32 columns only."""
    return stg.select(*[name for name, _ in STAGED_LAP_COLUMNS])


def track_status_flags(stg_laps: DataFrame) -> DataFrame:
    """One row per distinct non-NULL status string with its decoded flags.

    ``''`` is a status of its own. ``is_only_clear_track`` is string equality
    with '1', so '11' and '12' are clear but not only clear.
    """
    status = F.col("track_status_concat")
    flags = [status_has(status, code).alias(name) for code, name in TRACK_STATUS_CODES.items()]
    return (
        stg_laps.select("track_status_concat")
        .where(status.isNotNull())
        .distinct()
        .select(status, *flags, (status == F.lit("1")).alias("is_only_clear_track"))
    )
