"""The key-check report over all models built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.quality import quality_report_of
from pitwall.plans.models import MODEL_NAMES, Models, models
from pitwall.plans.staging import ENTRY_CAR


# The staged columns that decide which rows and keys the models have.
LAP_COLUMNS = [
    "lap_id", "year", "event_id_within_year", "driver_number", "team_name", "lap_number", "stint_nr",
    "lap_time_seconds", "tyre_life_in_laps", "compound", "track_status_concat", "pit_in_time_seconds",
    "pit_out_time_seconds", ENTRY_CAR,
]
RESULT_COLUMNS = ["result_id", "year", "event_id_within_year", "driver_number", "event_name", "team_id", "team_name"]


def _stored(staged: DataFrame, columns: list[str]) -> DataFrame:
    """``staged`` with these columns checkpointed and all others NULL."""
    others = {f.name: F.lit(None).cast(f.dataType) for f in staged.schema if f.name not in columns}
    return staged.select(*columns).checkpoint(eager=True).withColumns(others).select(*staged.columns)


def checked_models(ms: Models) -> dict[str, DataFrame]:
    """The nine models as far as key checks read them, with the staged tables checkpointed once.

    Every check reads a model built from the staged laps or results; a
    reliable checkpoint in the shared checkpoint folder computes each staged
    table once (keeping its entry partitioning, so the report windows still
    need no shuffle) and cuts the lineage, so a lost executor recomputes from
    the checkpoint rather than from the landed files. Only the columns that
    rows and keys depend on are stored; the models' other columns are NULL.
    """
    built = Models.from_staged(_stored(ms.stg_laps_work, LAP_COLUMNS), _stored(ms.stg_results, RESULT_COLUMNS))
    return {name: built.model(name) for name in MODEL_NAMES}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of the 25 declared key checks on all models."""
    return quality_report_of(checked_models(models(spark, root)))
