"""Reading landed timing files.

A landing holds one folder per race, ``year=Y/event_id=N``, with lap files
under one root and result files under another. The readers take a root path
(or a single Parquet file holding ``year`` and ``event_id`` as columns) and
always apply an explicit schema, so extra columns in the files are ignored
and a column missing from some files reads as NULL. Partition columns in the
schema are filled from the folder names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    DoubleType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pitwall.functions.values import (
    duration_seconds,
    iso_timestamp,
    nan_to_null,
    nanoseconds_to_seconds,
    round_to_long,
    sanitize_event_name,
)
from pitwall.schemas import (
    CONFORMED_LAP_FIELDS,
    CONFORMED_RESULT_FIELDS,
    LANDED_LAP_SCHEMA,
    LANDED_RESULT_SCHEMA,
    LAP_COUNTERS,
    RESULT_COUNTERS,
)

LAP_TABLE = "lap_timing"
RESULT_TABLE = "race_results"
CALENDAR_TABLE = "race_calendar"
RACE_FOLDERS = {LAP_TABLE: "laps", RESULT_TABLE: "results"}  # where the landing writer puts single races


def table_path(root: str, table: str) -> str:
    """Location of one landed table under a landing root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_race_folders(spark: SparkSession, schema: StructType, path: str, any_type: bool = False) -> DataFrame:
    """Files kept in one folder per race.

    Spark lists many folders with a task for each, which for races of about a
    thousand rows takes longer than reading them; here each task lists many.
    ``any_type`` takes files where a column without any value has another type:
    a download that knows no value of a column cannot tell its type (the deletion
    flags of early seasons). Spark's batch reader refuses such files and its row
    reader takes them. Both are settings of a session of the scan's own; the
    caller's session keeps its settings.
    """
    session, view = spark.newSession(), f"races_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * spark.sparkContext.defaultParallelism)
    if any_type:
        session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    session.read.schema(schema).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def scan_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The landed table under ``root`` or, where there is none, its folders of single races."""
    schema = {LAP_TABLE: LANDED_LAP_SCHEMA, RESULT_TABLE: LANDED_RESULT_SCHEMA}[table]
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(path):
        return spark.read.schema(schema).parquet(table_path(root, table))
    return scan_race_folders(spark, schema, f"{root.rstrip('/')}/{RACE_FOLDERS[table]}", any_type=True)


def scan_lap_files(spark: SparkSession, path: str) -> DataFrame:
    """Lap files as landed, with the landing schema (counters still doubles)."""
    return spark.read.schema(LANDED_LAP_SCHEMA).parquet(path)


def scan_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Result files as landed, with the landing schema."""
    return spark.read.schema(LANDED_RESULT_SCHEMA).parquet(path)


def scan_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The season calendars: one row per event."""
    return spark.read.parquet(path)


def _conform(df: DataFrame, fields, counters) -> list[Column]:
    cols = []
    for name, dtype in fields:
        c = F.col(name)
        if name in counters:
            c = round_to_long(c)
        elif isinstance(dtype, DoubleType):
            c = nan_to_null(c)
        cols.append(c.cast(dtype).alias(name))
    return cols


def conform_laps(landed: DataFrame) -> DataFrame:
    """Fix the raw lap types: counters rounded half away from zero to long,
    NaN to NULL, LapStartDate dropped. One row out per row in."""
    return landed.select(*_conform(landed, CONFORMED_LAP_FIELDS, LAP_COUNTERS))


def conform_results(landed: DataFrame) -> DataFrame:
    """Fix the raw result types: positions and laps rounded to long, NaN to
    NULL, qualifying times kept as doubles. One row out per row in."""
    return landed.select(*_conform(landed, CONFORMED_RESULT_FIELDS, RESULT_COUNTERS))


def landed_laps(spark: SparkSession, root: str) -> DataFrame:
    """Conformed lap rows of every landed file under ``root``."""
    return conform_laps(scan_landed(spark, root, LAP_TABLE))


def landed_results(spark: SparkSession, root: str) -> DataFrame:
    return conform_results(scan_landed(spark, root, RESULT_TABLE))


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return scan_calendar(spark, table_path(root, CALENDAR_TABLE))


def read_landed_laps(spark: SparkSession, root: str) -> DataFrame:
    """Landed laps typed as the raw lap table stores them, ready to merge.

    Nothing is filtered or deduplicated: repeats and rows without a key pass.
    """
    return landed_laps(spark, root)


def read_landed_results(spark: SparkSession, root: str) -> DataFrame:
    """Landed results typed as the raw result table stores them."""
    return landed_results(spark, root)


def normalize_temporal(df: DataFrame, nanosecond_columns: tuple[str, ...] = (),
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Durations become fractional seconds and datetimes ISO text, chosen by type.

    Interval columns become seconds as doubles; timestamp columns become ISO
    text with six fraction digits and a 'Z' (a timestamp with zone is written
    in UTC). A duration that a writer stored as whole nanoseconds cannot be told
    from a counter by its type, so such columns are named in
    ``nanosecond_columns``. Columns named in ``keep`` and those of other types
    pass unchanged, in order, in one projection.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in keep:
            pass
        elif isinstance(field.dataType, DayTimeIntervalType):
            c = duration_seconds(c)
        elif field.name in nanosecond_columns:
            c = nanoseconds_to_seconds(c)
        elif isinstance(field.dataType, TimestampNTZType):
            c = iso_timestamp(c, with_zone=False)
        elif isinstance(field.dataType, TimestampType):
            c = iso_timestamp(c, with_zone=True)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def attach_event_name(results: DataFrame, cal: DataFrame) -> DataFrame:
    """Add the sanitized calendar event name to result rows of (year, event_id).

    Testing events are not races and are left out of the lookup; a result whose
    race is missing from the calendar keeps the name it came with, or gets NULL.
    The lookup has one row per event, so Spark broadcasts it while it is small
    and shuffles beyond.
    """
    names = cal.where(~F.col("EventFormat").eqNullSafe(F.lit("testing"))).select(
        "year", F.col("RoundNumber").alias("event_id"),
        sanitize_event_name(F.col("EventName")).alias("_calendar_name"))
    names = names.groupBy("year", "event_id").agg(F.min("_calendar_name").alias("_calendar_name"))
    own = F.col("event_name") if "event_name" in results.columns else F.lit(None).cast("string")
    return (results.join(names, ["year", "event_id"], "left")
            .withColumn("event_name", F.coalesce("_calendar_name", own)).drop("_calendar_name"))
