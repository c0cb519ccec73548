"""Audits of the landed files and the raw keys.

These jobs look at landings as delivered: repeated rows, races landed twice
with corrections, races landed only in part or late, and keys that the
append-only tables hold more than once. Everything is grouped by race, file
or key; exact-repeat groups are counted with partial aggregation, so a group
of copies holding a large share of rows is combined on each task before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.keys import fingerprint64, lap_key_text, result_key_text
from pitwall.functions.values import (
    ntz_epoch_seconds,
    round_to_long,
    sanitize_event_name,
    utc_epoch_seconds,
)
from pitwall.plans.models import models
from pitwall.plans.staging import ENTRY_CAR, entry_car
from pitwall.sources.landing import (
    LAP_TABLE,
    calendar,
    landed_laps,
    landed_results,
    scan_lap_files,
    table_path,
)


def not_testing() -> Column:
    """Calendar rows that are not testing events; a NULL format is kept."""
    return ~F.col("EventFormat").eqNullSafe(F.lit("testing"))


def race_events_of(cal: DataFrame) -> DataFrame:
    """Non-testing calendar events with sanitized names."""
    return cal.where(not_testing()).select(
        "year",
        F.col("RoundNumber").alias("event_id"),
        sanitize_event_name(F.col("EventName")).alias("event_name"),
        F.col("EventFormat").alias("event_format"),
        F.col("EventDate").alias("event_date"),
    )


def lap_keys_of(landed: DataFrame) -> DataFrame:
    """Key text and id of every landed lap row, repeats included.

    The lap number is rounded half away from zero before it enters the key;
    the column itself is reported as landed.
    """
    text = lap_key_text(F.col("year"), F.col("event_id"), F.col("DriverNumber"),
                        round_to_long(F.col("LapNumber")))
    return landed.select(
        "year", "event_id", "DriverNumber", "LapNumber", "landed_at", text.alias("lap_key_text"),
    ).withColumn("lap_id", fingerprint64(F.col("lap_key_text")))


def _lap_key(df: DataFrame) -> Column:
    return lap_key_text(F.col("year"), F.col("event_id"), F.col("DriverNumber"), F.col("LapNumber"))


def first_load_corrections(rows: DataFrame, key: Column, compared: list[str], pick: list[Column],
                           out: list[tuple[str, str]]) -> DataFrame:
    """Later-landed rows whose compared values match no row of the key's first
    landing, so the append-only raw table never receives them.

    One row per (key, later landing) that holds such a correction; rows with a
    NULL ``key`` are left out. ``pick`` orders candidate rows (first wins) both
    among the corrections and among the first landing's rows, and ``out`` names
    (output column, source column) pairs of ``compared`` taken from each side.

    Only races that landed more than once can hold corrections. Their rows are
    reduced to distinct versions, so repeats are combined before the shuffle,
    and everything after that looks at one key's versions at a time.
    """
    again = rows.groupBy("year", "event_id").agg(F.min("landed_at").alias("low"), F.max("landed_at").alias("high"))
    versions = (rows.join(again.where("low < high"), ["year", "event_id"], "left_semi")
                .select(key.alias("key_text"), "landed_at", *compared).where(F.col("key_text").isNotNull()).distinct())
    chosen = F.struct(*pick, *[F.col(src).alias(f"v_{i}") for i, (_, src) in enumerate(out)])
    of_key, of_values = Window.partitionBy("key_text"), Window.partitionBy("key_text", *compared)
    dated = (versions.withColumn("first_landed_at", F.min("landed_at").over(of_key))
             .withColumn("_first", F.min(F.when(F.col("landed_at") == F.col("first_landed_at"), chosen)).over(of_key))
             .withColumn("_seen_at", F.min("landed_at").over(of_values)))
    corrections = (dated.where(F.col("_seen_at") > F.col("first_landed_at"))
                   .groupBy("key_text", "landed_at", "first_landed_at")
                   .agg(F.min(chosen).alias("_later"), F.min("_first").alias("_first")))
    return corrections.select("key_text", "landed_at", "first_landed_at", *[
        F.col(side).getField(f"v_{i}").alias(f"{prefix}{name}")
        for i, (name, _) in enumerate(out) for side, prefix in (("_later", ""), ("_first", "first_"))])


def late_corrections_of(conformed_laps: DataFrame) -> DataFrame:
    """Lap rows landed after their key's first landing with a different lap
    time or deletion flag; the smallest lap time (NULLs last) represents each."""
    pick = [F.col("LapTime").isNull().alias("p0"), F.col("LapTime").alias("p1"),
            F.col("Deleted").isNull().alias("p2"), F.col("Deleted").alias("p3")]
    out = first_load_corrections(
        conformed_laps, _lap_key(conformed_laps), ["LapTime", "Deleted"], pick,
        [("lap_time", "LapTime"), ("deleted", "Deleted")],
    )
    return out.select("key_text", "landed_at", "first_landed_at", "lap_time", "first_lap_time",
                      "deleted", "first_deleted")


def result_corrections_of(conformed_results: DataFrame) -> DataFrame:
    """Result rows landed after their key's first landing whose classification
    differs from every first-landed row; the greatest points represent each."""
    key = result_key_text(F.col("year"), F.col("event_id"), F.col("DriverNumber"))
    pick = [F.col("Points").isNull().alias("p0"), (-F.col("Points")).alias("p1"),
            F.col("ClassifiedPosition").isNull().alias("p2"),
            F.col("ClassifiedPosition").alias("p3")]
    out = first_load_corrections(
        conformed_results, key, ["ClassifiedPosition", "Position", "Points", "Status"], pick,
        [("classified_position", "ClassifiedPosition"), ("points", "Points")],
    )
    return out.select("key_text", "landed_at", "first_landed_at", "classified_position",
                      "first_classified_position", "points", "first_points")


def partial_race_loads_of(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Races with landed laps but no results, or results but no laps."""
    tagged = laps.select("year", "event_id", F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        results.select("year", "event_id", F.lit(0).alias("l"), F.lit(1).alias("r")))
    counts = tagged.groupBy("year", "event_id").agg(
        F.sum("l").cast("long").alias("lap_rows"), F.sum("r").cast("long").alias("result_rows"))
    return counts.where((F.col("lap_rows") == 0) | (F.col("result_rows") == 0)).select(
        "year", "event_id", (F.col("lap_rows") > 0).alias("has_laps"),
        (F.col("result_rows") > 0).alias("has_results"), "lap_rows", "result_rows")


def landed_races(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct races with any landed lap or result row."""
    return laps.select("year", "event_id").unionByName(results.select("year", "event_id")).distinct()


def missing_calendar_races_of(cal: DataFrame, laps: DataFrame, results: DataFrame) -> DataFrame:
    """Non-testing calendar events for which nothing was landed."""
    events = cal.where(not_testing()).select(
        "year", F.col("RoundNumber").alias("event_id"), F.col("EventName").alias("event_name"),
        F.col("EventDate").alias("event_date"))
    return events.join(landed_races(laps, results), ["year", "event_id"], "left_anti")


def late_landed_races_of(cal: DataFrame, laps: DataFrame, results: DataFrame,
                         days: float = 7.0) -> DataFrame:
    """Races whose first file landed more than ``days`` after the event date."""
    first = (
        laps.select("year", "event_id", "landed_at")
        .unionByName(results.select("year", "event_id", "landed_at"))
        .groupBy("year", "event_id").agg(F.min("landed_at").alias("first_landed_at"))
    )
    events = cal.where(not_testing()).select(
        "year", F.col("RoundNumber").alias("event_id"), F.col("EventDate").alias("event_date"))
    late = (utc_epoch_seconds(F.col("first_landed_at")) - ntz_epoch_seconds(F.col("event_date"))) / 86400.0
    return (
        first.join(events, ["year", "event_id"], "inner")
        .withColumn("days_late", late)
        .where(F.col("days_late") > F.lit(days))
        .select("year", "event_id", "event_date", "first_landed_at", "days_late")
    )


def duplicate_landed_rows_of(landed: DataFrame) -> DataFrame:
    """Rows landed more than once with every column equal (NULL equals NULL,
    NaN equals NaN), with their number of copies."""
    counted = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "year", "event_id", "DriverNumber", "LapNumber", "landed_at", "copies")


def duplicate_keys_of(stg_laps: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Keys that the staged tables hold more than once, with their copy counts."""
    lap_text = lap_key_text(F.col("year"), F.col("event_id_within_year"), F.col("driver_number"),
                            F.col("lap_number"))
    res_text = result_key_text(F.col("year"), F.col("event_id_within_year"), F.col("driver_number"))
    laps = stg_laps.select(F.lit("stg_laps").alias("model"), lap_text.alias("key_text"))
    results = stg_results.select(F.lit("stg_results").alias("model"), res_text.alias("key_text"))
    return (
        laps.unionByName(results).groupBy("model", "key_text")
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def _many(df: DataFrame, group: str, variant: str, kind: str) -> DataFrame:
    pairs = df.where(F.col(group).isNotNull() & F.col(variant).isNotNull()).select(
        "year", group, variant).distinct()
    return (
        pairs.groupBy("year", group)
        .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list(variant)).alias("variants"))
        .where(F.col("variant_count") > 1)
        .select("year", F.lit(kind).alias("kind"), F.col(group).alias("value"), "variant_count", "variants")
    )


def team_name_conflicts_of(stg_results: DataFrame) -> DataFrame:
    """Team ids with several names and names with several ids in one season.

    Distinct (id, name) pairs are taken first, so each list holds only the
    distinct variants of one team in one season.
    """
    return _many(stg_results, "team_id", "team_name", "id_with_many_names").unionByName(
        _many(stg_results, "team_name", "team_id", "name_with_many_ids"))


def driver_team_changes_of(stg_results: DataFrame) -> DataFrame:
    """Drivers who raced for more than one team id within a season."""
    pairs = stg_results.where(F.col("driver_id").isNotNull() & F.col("team_id").isNotNull()).select(
        "year", "driver_id", "team_id").distinct()
    return (
        pairs.groupBy("year", "driver_id")
        .agg(F.count(F.lit(1)).alias("team_count"), F.array_sort(F.collect_list("team_id")).alias("team_ids"))
        .where(F.col("team_count") > 1)
    )


def landing_batch_audit_of(conformed_laps: DataFrame) -> DataFrame:
    """What each landing time brought: races, rows, rows whose key is new, and
    rows without a key.

    Rows are counted per key and landing first; the key's first landing is then
    found among its few counts.
    """
    key_parts = ["year", "event_id", ENTRY_CAR, "LapNumber"]
    counted = (conformed_laps.withColumn(ENTRY_CAR, entry_car())
               .groupBy(*key_parts, "landed_at").agg(F.count(F.lit(1)).alias("_n")))
    dated = counted.withColumn("_first", F.min("landed_at").over(Window.partitionBy(*key_parts)))
    no_key = F.col("LapNumber").isNull()

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return dated.groupBy("year", "landed_at").agg(
        F.count_distinct("event_id").alias("races"),
        F.sum("_n").alias("rows"),
        rows_where(~no_key & (F.col("landed_at") == F.col("_first"))).alias("new_key_rows"),
        rows_where(no_key).alias("null_key_rows"),
    )


# Jobs of (spark, landing root) ----------------------------------------------------------

def race_events(spark, root):
    """The calendar's race events with sanitized names, testing left out."""
    return race_events_of(calendar(spark, root))


def lap_keys(spark, root):
    """Key text and 64-bit id of every landed lap row."""
    return lap_keys_of(scan_lap_files(spark, table_path(root, LAP_TABLE)))


def late_corrections(spark, root):
    """Landed lap rows that differ from the first-loaded version of their key."""
    return late_corrections_of(landed_laps(spark, root))


def result_corrections(spark, root):
    """Later-landed result rows whose classification differs from the first-loaded one."""
    return result_corrections_of(landed_results(spark, root))


def partial_race_loads(spark, root):
    """Races landed with laps but no results, or results but no laps."""
    return partial_race_loads_of(landed_laps(spark, root), landed_results(spark, root))


def missing_calendar_races(spark, root):
    """Calendar race events for which nothing was landed."""
    return missing_calendar_races_of(calendar(spark, root), landed_laps(spark, root),
                                     landed_results(spark, root))


def late_landed_races(spark, root):
    """Races whose first files landed more than seven days after the event."""
    return late_landed_races_of(calendar(spark, root), landed_laps(spark, root),
                                landed_results(spark, root))


def duplicate_landed_rows(spark, root):
    """Exact repeats inside the landed lap files."""
    return duplicate_landed_rows_of(scan_lap_files(spark, table_path(root, LAP_TABLE)))


def duplicate_keys(spark, root):
    """Lap and result keys that the staged tables hold more than once."""
    ms = models(spark, root)
    return duplicate_keys_of(ms.stg_laps, ms.stg_results)


def team_name_conflicts(spark, root):
    """Team ids with several names and names shared by several ids, per season."""
    return team_name_conflicts_of(models(spark, root).stg_results)


def driver_team_changes(spark, root):
    """Drivers who raced for more than one team id within a season."""
    return driver_team_changes_of(models(spark, root).stg_results)


def landing_batch_audit(spark, root):
    """What each landing time brought to the lap table."""
    return landing_batch_audit_of(landed_laps(spark, root))

